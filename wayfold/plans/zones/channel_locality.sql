-- The zone that holds most of each channel's audience.
-- uses: channel_subscriptions, last_location
SELECT
    channel_id, sum(users)::BIGINT AS subscribers, count(*) AS zones,
    first(zone_id ORDER BY users DESC, zone_id) AS main_zone_id, max(users) / sum(users) AS main_zone_share
FROM (
    SELECT channel_id, zone_id, count(*) AS users
    FROM channel_subscriptions JOIN last_location USING (user_id)
    GROUP BY ALL
)
GROUP BY channel_id
