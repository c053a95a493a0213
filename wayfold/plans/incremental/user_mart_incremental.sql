-- After all deliveries, the stored user mart is that of the merged log.
-- uses: user_mart_over_merged_log
SELECT * FROM user_mart_over_merged_log
