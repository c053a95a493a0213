-- Who follows which channel.
-- uses: flat_events
SELECT
    subscription_user AS user_id, subscription_channel AS channel_id, min(date) AS first_date, count(*) AS times,
    count(*) OVER (PARTITION BY subscription_channel) AS channel_size
FROM flat_events
WHERE subscription_user IS NOT NULL AND subscription_channel IS NOT NULL
GROUP BY subscription_user, subscription_channel
