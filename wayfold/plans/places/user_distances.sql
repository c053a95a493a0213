-- The distance between the last positions of every two users, in both directions and to oneself.
-- uses: last_positions
SELECT a.user_id, b.user_id AS other, 12742 * asin(sqrt(least(1,
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
))) AS distance_km
FROM last_positions AS a, last_positions AS b
