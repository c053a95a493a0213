-- Messages within 1 km and 15 minutes of each other whose senders share a channel.
-- uses: close_events, co_subscribers
SELECT
    a.event_id AS left_event_id, b.event_id AS right_event_id, user_left, user_right,
    greatest(a.datetime, b.datetime) AS alert_at, distance_km
FROM close_events
JOIN co_subscribers ON user_left = a.message_from AND user_right = b.message_from
WHERE alert_at <= least(a.datetime, b.datetime) + INTERVAL 15 MINUTE
