-- Each zone's distinct users over trailing windows.
-- uses: zoned_events, log_calendar
SELECT
    zone_id, day AS date,
    count(DISTINCT actor) FILTER (WHERE e.date = day) AS users_1d,
    count(DISTINCT actor) FILTER (WHERE e.date > day - 7) AS users_7d,
    count(DISTINCT actor) AS users_28d
FROM zoned_events AS e JOIN log_calendar ON e.date BETWEEN day - 27 AND day
WHERE actor IS NOT NULL
GROUP BY zone_id, day
