-- The first message of each stay.
-- uses: message_trails
SELECT
    event_id, user_id, date, before.city AS prev_city, city, before.datetime AS left_at, datetime AS arrived_at,
    CASE WHEN before IS NOT NULL THEN 12742 * asin(sqrt(least(1,
        pow(sin(radians(before.lat - lat) / 2), 2)
        + cos(radians(before.lat)) * cos(radians(lat)) * pow(sin(radians(before.lon - lon) / 2), 2)
    ))) END AS jump_km
FROM message_trails
WHERE city IS DISTINCT FROM before.city
