-- The events that backtests and predictions may see.
SELECT * FROM geo_events WHERE date < DATE '2022-05-01'
