-- Every day from the first to the last of the log.
SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM geo_events
