-- The user mart of a single day.
-- uses: user_mart_over_run_day_log
SELECT * FROM user_mart_over_run_day_log
