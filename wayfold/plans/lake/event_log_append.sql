-- What becomes of each delivered event.
-- uses: merged_log
SELECT DISTINCT
    event_id, delivered_on,
    CASE WHEN inbox.date IS NULL THEN 'quarantined'
         WHEN event_id IN (SELECT event_id FROM geo_events) THEN 'known'
         WHEN brought_on < delivered_on THEN 'resent'
         ELSE 'appended' END AS outcome,
    merged.date AS stored_date,
    CASE WHEN abs(merged.lat) <= 90 AND abs(merged.lon) <= 180 THEN merged.lat END AS stored_lat,
    CASE WHEN abs(merged.lat) <= 90 AND abs(merged.lon) <= 180 THEN merged.lon END AS stored_lon
FROM event_inbox AS inbox
LEFT JOIN merged_log AS merged USING (event_id)
