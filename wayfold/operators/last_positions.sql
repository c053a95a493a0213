-- Each sender's latest message with a latitude, if its position is valid.
-- uses: flat_events
SELECT message_from AS user_id, event_id, lat, lon, message_ts AS ts
FROM flat_events
WHERE message_from IS NOT NULL AND lat IS NOT NULL
QUALIFY located
    AND row_number() OVER (PARTITION BY message_from ORDER BY date DESC, message_ts DESC NULLS LAST, event_id DESC) = 1
