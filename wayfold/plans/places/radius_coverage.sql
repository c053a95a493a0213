-- Per zone and radius, the users who have another user in range.
-- uses: last_location, nearest_users
SELECT
    zone_id, radius_km, count(*) AS users, count(*) FILTER (WHERE distance_km <= radius_km) AS with_neighbour,
    with_neighbour / users AS share
FROM (
    SELECT zone_id, distance_km, unnest([1, 2, 5, 10, 25, 50]) AS radius_km
    FROM last_location LEFT JOIN (FROM nearest_users WHERE rank = 1) USING (user_id)
)
GROUP BY zone_id, radius_km
