-- Days with at least twice the usual number of users.
-- uses: daily_active_users
SELECT
    today.zone_id, today.date, today.users,
    coalesce(sum(past.users), 0) / 4 AS baseline, today.users / nullif(baseline, 0) AS ratio
FROM daily_active_users AS today
LEFT JOIN daily_active_users AS past ON past.zone_id = today.zone_id AND today.date - past.date IN (7, 14, 21, 28)
WHERE today.date >= (SELECT min(date) + 28 FROM geo_events)
GROUP BY today.zone_id, today.date, today.users
HAVING today.users >= 5 AND today.users >= 2 * baseline
