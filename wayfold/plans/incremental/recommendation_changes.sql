-- The recommendations that differ between the log and the merged log.
-- uses: friend_recommendations, friend_recommendations_over_merged_log
SELECT
    user_left, user_right,
    CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    unnest(coalesce(becomes, was))
FROM (SELECT user_left, user_right, struct_pack(zone_id, local_time) AS was FROM friend_recommendations)
FULL JOIN (
    SELECT user_left, user_right, struct_pack(zone_id, local_time) AS becomes
    FROM friend_recommendations_over_merged_log
) USING (user_left, user_right)
WHERE was IS DISTINCT FROM becomes
