-- The five channels whose audience is most like each channel's.
-- uses: channel_subscriptions
SELECT
    channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY jaccard DESC, other_channel_id)::INT AS rank,
    other_channel_id, shared_users, jaccard
FROM (
    SELECT
        a.channel_id, b.channel_id AS other_channel_id, count(*) AS shared_users,
        count(*) / (a.channel_size + b.channel_size - count(*)) AS jaccard
    FROM channel_subscriptions AS a
    JOIN channel_subscriptions AS b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.channel_size, b.channel_size
)
WHERE shared_users >= 2
QUALIFY rank <= 5
