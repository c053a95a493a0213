-- Events too far from the actor's previous one for the time between them.
-- uses: flat_events
SELECT * FROM (
    SELECT
        event_id, actor AS user_id, before.event_id AS prev_event_id,
        12742 * asin(sqrt(least(1,
            pow(sin(radians(before.lat - lat) / 2), 2)
            + cos(radians(before.lat)) * cos(radians(lat)) * pow(sin(radians(before.lon - lon) / 2), 2)
        ))) AS distance_km,
        (epoch_us(datetime) - epoch_us(before.datetime)) / 1e6 AS seconds,
        distance_km * 3600 / nullif(seconds, 0) AS speed_kmh
    FROM (
        SELECT *, lag({event_id: event_id, datetime: datetime, lat: lat, lon: lon})
            OVER (PARTITION BY actor ORDER BY datetime, event_id) AS before
        FROM flat_events
        WHERE actor IS NOT NULL AND datetime IS NOT NULL AND located
    )
    WHERE before IS NOT NULL
)
WHERE distance_km > 100 AND (speed_kmh IS NULL OR speed_kmh > 1000)
