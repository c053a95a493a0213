-- Per city, the events whose local time depends on the choice of time zone map.
-- uses: parsed_cities, zoned_events
SELECT
    zone_id, city, mapped, timezone AS full_timezone, short_timezone,
    count(by_full) AS events,
    count(*) FILTER (WHERE by_full <> by_short) AS time_differs,
    count(*) FILTER (WHERE by_full::DATE <> by_short::DATE) AS day_differs
FROM parsed_cities
LEFT JOIN (
    SELECT zone_id, local_time AS by_full, timezone(short_timezone, timezone('UTC', datetime)) AS by_short
    FROM zoned_events
) USING (zone_id)
WHERE usable
GROUP BY ALL
