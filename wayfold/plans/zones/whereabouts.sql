-- The zone of each sender at each instant at which they sent a located message.
-- uses: zoned_events
SELECT message_from AS user_id, datetime, max(event_id) AS event_id, arg_max(zone_id, event_id) AS zone_id
FROM zoned_events
WHERE message_from IS NOT NULL AND datetime IS NOT NULL
GROUP BY message_from, datetime
