-- The active members of each zone's weekly cohorts in each later week.
-- uses: first_seen, flat_events
SELECT
    zone_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM (
    SELECT user_id, zone_id, date_trunc('week', first_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY zone_id, cohort_week) AS cohort_size
    FROM first_seen
)
JOIN flat_events ON actor = user_id AND week >= cohort_week
GROUP BY 1, 2, 3, 4
