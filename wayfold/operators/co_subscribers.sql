-- All pairs of users who follow a common channel.
-- uses: channel_subscriptions
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
FROM channel_subscriptions AS a
JOIN channel_subscriptions AS b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
GROUP BY ALL
