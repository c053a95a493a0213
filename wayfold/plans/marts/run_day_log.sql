-- The events of the day that the one-day marts describe.
SELECT * FROM geo_events WHERE date = DATE '2022-05-01'
