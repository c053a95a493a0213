-- The log plus the earliest dated delivery of each further event.
SELECT DISTINCT event_id, date, lat, lon, event, NULL::DATE AS brought_on FROM geo_events
UNION ALL
SELECT event_id, date, lat, lon, event, delivered_on
FROM event_inbox ANTI JOIN geo_events USING (event_id)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_on) = 1
