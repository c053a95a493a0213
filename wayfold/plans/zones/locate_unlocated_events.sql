-- The last known zone of the actor of each event without a position.
-- uses: flat_events, whereabouts
SELECT
    e.event_id, e.actor AS user_id, seen.event_id AS source_event_id, seen.zone_id,
    (epoch_us(e.datetime) - epoch_us(seen.datetime)) // 1000000 AS age_seconds
FROM flat_events AS e
LEFT JOIN whereabouts AS seen ON seen.user_id = e.actor AND seen.datetime <= e.datetime
WHERE e.actor IS NOT NULL AND NOT e.located
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY seen.datetime DESC) = 1
