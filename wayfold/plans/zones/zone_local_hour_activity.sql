-- Each zone's activity by local weekday and hour.
-- uses: zoned_events
SELECT
    zone_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour,
    count(*) AS events, count(message_id) AS messages, count(DISTINCT actor) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM zoned_events
WHERE local_time IS NOT NULL
GROUP BY 1, 2, 3
