-- Moves between cities per month.
-- uses: city_changes
WITH flows AS (
    SELECT
        date_trunc('month', date)::DATE AS month, prev_city AS from_city, city AS to_city,
        count(*) AS moves, count(DISTINCT user_id) AS users
    FROM city_changes
    WHERE prev_city IS NOT NULL
    GROUP BY ALL
)
SELECT
    flow.*,
    flow.moves / sum(flow.moves) OVER (PARTITION BY flow.month, flow.from_city) AS share,
    flow.moves - coalesce(back.moves, 0) AS net_moves
FROM flows AS flow
LEFT JOIN flows AS back ON back.month = flow.month AND back.from_city = flow.to_city AND back.to_city = flow.from_city
