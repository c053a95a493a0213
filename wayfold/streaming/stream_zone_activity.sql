-- Weekly event counts per zone.
-- uses: zone_mart_per_event
SELECT month, week, zone_id, week_message, week_reaction, week_subscription FROM zone_mart_per_event
