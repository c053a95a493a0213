-- Each zone's distinct users per day.
-- uses: zoned_events
SELECT zone_id, date, count(DISTINCT actor) AS users FROM zoned_events WHERE actor IS NOT NULL GROUP BY ALL
