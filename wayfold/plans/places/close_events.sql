-- Events of two users within 1 km and 30 minutes of each other.
-- uses: flat_events
SELECT a, b, 12742 * asin(sqrt(least(1,
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
))) AS distance_km
FROM (SELECT event_id, actor, message_from, datetime, lat, lon FROM flat_events WHERE located) AS a
JOIN (SELECT event_id, actor, message_from, datetime, lat, lon FROM flat_events WHERE located) AS b
    ON b.datetime BETWEEN a.datetime - INTERVAL 30 MINUTE AND a.datetime + INTERVAL 30 MINUTE
WHERE sign(b.actor::HUGEINT - a.actor) = 1 AND distance_km <= 1
