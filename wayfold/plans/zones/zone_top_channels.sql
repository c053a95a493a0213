-- The ten most followed channels of each zone.
-- uses: last_location, channel_subscriptions
SELECT
    zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel_id)::INT AS rank,
    channel_id, count(*) AS subscribers,
    (count(*) / zone_users) / (sum(count(*)) OVER (PARTITION BY channel_id) / all_users) AS lift
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id) AS zone_users, count(*) OVER () AS all_users FROM last_location)
JOIN channel_subscriptions USING (user_id)
GROUP BY zone_id, channel_id, zone_users, all_users
QUALIFY rank <= 10
