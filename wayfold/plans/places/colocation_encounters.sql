-- Users who were close to each other at the same time.
-- uses: close_events
SELECT
    a.actor AS user_left, b.actor AS user_right,
    count(DISTINCT least(a.datetime, b.datetime)::DATE) AS days,
    min(least(a.datetime, b.datetime)) AS first_at,
    max(least(a.datetime, b.datetime)) AS last_at,
    min(distance_km) AS min_distance_km
FROM close_events
GROUP BY 1, 2
