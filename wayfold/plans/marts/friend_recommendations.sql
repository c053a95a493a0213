-- The recommended pairs with the zone and local time of the left user.
-- uses: friend_candidates, last_location, parsed_cities
SELECT user_left, user_right, zone_id, timezone(short_timezone, timezone('UTC', ts)) AS local_time
FROM friend_candidates
JOIN last_location ON user_id = user_left
JOIN parsed_cities USING (zone_id)
