-- How many of the past's nearby strangers have written to each other since.
-- uses: nearby_strangers_over_past_log, contact_pairs
SELECT zone_id, recommended, count(*) AS pairs, count(u1) AS converted, count(u1) / count(*) AS conversion_rate
FROM nearby_strangers_over_past_log
LEFT JOIN contact_pairs ON u1 = user_left AND u2 = user_right
GROUP BY zone_id, recommended
