-- Activity per map cell at three zoom levels.
-- uses: flat_events
SELECT
    cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
    count(*) AS events, count(message_id) AS messages, count(DISTINCT actor) AS users
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM flat_events WHERE located)
GROUP BY ALL
