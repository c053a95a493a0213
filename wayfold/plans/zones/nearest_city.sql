-- Each located event's nearest city.
-- uses: zoned_events
SELECT event_id, zone_id, city, distance_km, timezone, local_time FROM zoned_events
