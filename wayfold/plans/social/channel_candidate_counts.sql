-- Each user's co-subscribers, with and without earlier contact.
-- uses: channel_subscriptions, contact_lists
SELECT
    own.user_id, count(DISTINCT own.channel_id) AS channels,
    count(DISTINCT other.user_id) - 1 AS co_subscribers,
    count(DISTINCT known.contact_id) AS contacted,
    co_subscribers - contacted AS candidates
FROM channel_subscriptions AS own
JOIN channel_subscriptions AS other USING (channel_id)
LEFT JOIN contact_lists AS known ON known.user_id = own.user_id AND known.contact_id = other.user_id
GROUP BY own.user_id
