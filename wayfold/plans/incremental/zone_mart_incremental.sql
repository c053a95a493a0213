-- After all deliveries, the stored zone mart is that of the merged log.
-- uses: zone_mart_over_merged_log
SELECT * FROM zone_mart_over_merged_log
