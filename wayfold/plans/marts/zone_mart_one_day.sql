-- The zone mart of a single day.
-- uses: zone_mart_over_run_day_log
SELECT * FROM zone_mart_over_run_day_log
