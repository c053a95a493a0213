-- Each user's last known position and its zone.
-- uses: last_positions, zoned_events
SELECT last_positions.*, zone_id FROM last_positions JOIN zoned_events USING (event_id)
