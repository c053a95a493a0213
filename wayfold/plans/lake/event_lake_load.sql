-- Per day, where the rows of the raw log end up.
SELECT
    date,
    count(*) AS rows_read,
    count(*) - count(DISTINCT event_id) AS repeats,
    count(DISTINCT event_id) FILTER (WHERE event IS NULL) AS quarantined,
    count(DISTINCT event_id) FILTER (WHERE event IS NOT NULL) AS stored,
    count(DISTINCT event_id) FILTER (WHERE event IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180) AS located
FROM geo_events
GROUP BY date
