-- Users whose sets of map cells overlap by at least three tenths.
-- uses: flat_events
WITH cells AS (
    SELECT actor, floor(lat * 100) AS y, floor(lon * 100) AS x, count(*) OVER (PARTITION BY actor) AS size
    FROM flat_events
    WHERE located
    GROUP BY 1, 2, 3
    QUALIFY size >= 3
)
SELECT
    a.actor AS user_left, b.actor AS user_right, count(*) AS shared_cells,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM cells AS a JOIN cells AS b ON a.y = b.y AND a.x = b.x AND a.actor < b.actor
GROUP BY a.actor, b.actor, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
