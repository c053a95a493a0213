-- Each event with its zone and local time, if it is located.
-- uses: flat_events, nearest_city
SELECT event_id, date, actor, zone_id, city, local_time FROM flat_events LEFT JOIN nearest_city USING (event_id)
