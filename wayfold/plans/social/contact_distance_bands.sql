-- Contacts by the distance between their last positions.
-- uses: contact_pairs, last_positions, co_subscribers
SELECT
    CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 1 THEN 'to_1km' WHEN km <= 10 THEN 'to_10km'
         WHEN km <= 100 THEN 'to_100km' WHEN km <= 1000 THEN 'to_1000km' ELSE 'beyond' END AS band,
    count(*) AS pairs, count(*) FILTER (WHERE mutual) AS mutual_pairs, count(shared_channels) AS sharing_channel,
    sum(sent_by_u1 + sent_by_u2)::BIGINT AS messages
FROM contact_pairs
LEFT JOIN (
    SELECT u1, u2, 12742 * asin(sqrt(least(1,
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
    ))) AS km
    FROM contact_pairs JOIN last_positions AS a ON a.user_id = u1 JOIN last_positions AS b ON b.user_id = u2
) USING (u1, u2)
LEFT JOIN co_subscribers ON user_left = u1 AND user_right = u2
GROUP BY band
