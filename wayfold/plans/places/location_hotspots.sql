-- Dense clusters of last positions.
-- uses: user_distances
WITH RECURSIVE nearby AS (
    SELECT user_id, other FROM user_distances WHERE distance_km <= 0.5
), counted AS (
    SELECT user_id, count(*) - 1 AS neighbours FROM nearby GROUP BY user_id
), reached AS (
    SELECT user_id, user_id AS core_id FROM counted WHERE neighbours >= 4
    UNION
    SELECT other, core_id FROM reached JOIN counted USING (user_id) JOIN nearby USING (user_id) WHERE neighbours >= 4
)
SELECT
    user_id, neighbours,
    CASE WHEN neighbours >= 4 THEN 'core' WHEN count(core_id) > 0 THEN 'border' ELSE 'noise' END AS role,
    min(core_id) AS cluster_id
FROM counted LEFT JOIN reached USING (user_id)
GROUP BY user_id, neighbours
