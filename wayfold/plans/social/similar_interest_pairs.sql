-- Users who share at least two channels and half of all that either follows.
-- uses: channel_subscriptions, co_subscribers, contact_pairs
WITH sizes AS (SELECT user_id, count(*) AS size FROM channel_subscriptions GROUP BY user_id)
SELECT
    user_left, user_right, shared_channels, shared_channels / (a.size + b.size - shared_channels) AS jaccard,
    u1 IS NOT NULL AS in_contact
FROM co_subscribers
JOIN sizes AS a ON a.user_id = user_left
JOIN sizes AS b ON b.user_id = user_right
LEFT JOIN contact_pairs ON u1 = user_left AND u2 = user_right
WHERE shared_channels >= 2 AND jaccard >= 0.5
