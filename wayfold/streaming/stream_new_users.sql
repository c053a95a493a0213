-- New users per day and zone, with running totals.
-- uses: first_seen
SELECT
    first_date AS date, zone_id, count(*) AS new_users,
    sum(count(*)) OVER (PARTITION BY zone_id ORDER BY first_date)::BIGINT AS total_users
FROM first_seen
GROUP BY first_date, zone_id
