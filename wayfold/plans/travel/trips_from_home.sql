-- Runs of stays away from home that follow a stay at home.
-- uses: user_stays, home_city
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY home_stays) AS trip_no, home AS home_city,
    list(city ORDER BY stay_no) AS route, min(start_date) AS start_date, max(end_date) AS end_date,
    home_stays < all_home_stays AS returned
FROM (
    SELECT
        stay.*, settled.home_city AS home,
        count(*) FILTER (WHERE city = home) OVER (PARTITION BY user_id ORDER BY stay_no) AS home_stays,
        count(*) FILTER (WHERE city = home) OVER (PARTITION BY user_id) AS all_home_stays
    FROM user_stays AS stay JOIN home_city AS settled USING (user_id)
)
WHERE city <> home AND home_stays > 0
GROUP BY user_id, home, home_stays, all_home_stays
