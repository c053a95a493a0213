-- Each user's runs of events without a pause of more than 30 minutes.
-- uses: flat_events, nearest_city
SELECT
    actor AS user_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS events,
    first(zone_id ORDER BY datetime, event_id) FILTER (WHERE zone_id IS NOT NULL) AS zone_id
FROM (
    SELECT *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY actor ORDER BY datetime, event_id) AS session_no
    FROM (
        SELECT
            actor, event_id, datetime, zone_id,
            datetime > lag(datetime) OVER (PARTITION BY actor ORDER BY datetime, event_id) + INTERVAL 30 MINUTE
                AS after_pause
        FROM flat_events LEFT JOIN nearest_city USING (event_id)
        WHERE actor IS NOT NULL AND datetime IS NOT NULL
    )
)
GROUP BY actor, session_no
