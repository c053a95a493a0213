-- Per week, the users first seen in each zone beside those of its users who registered.
-- uses: flat_events, first_seen
SELECT
    date_trunc('month', day)::DATE AS month, date_trunc('week', day)::DATE AS week, zone_id,
    count(*) FILTER (WHERE NOT logged) AS first_seen, count(*) FILTER (WHERE logged) AS registered
FROM (
    SELECT zone_id, first_date AS day, false AS logged FROM first_seen
    UNION ALL
    SELECT zone_id, min(date), true
    FROM flat_events LEFT JOIN first_seen ON user_id = registration_user
    WHERE registration_user IS NOT NULL
    GROUP BY registration_user, zone_id
)
GROUP BY ALL
