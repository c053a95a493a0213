-- Each user's current city, home city and travels.
-- uses: current_city, home_city, user_stays
SELECT user_id, act_city, local_time, home.home_city, travel_count, travel_array
FROM current_city
LEFT JOIN home_city AS home USING (user_id)
JOIN (
    SELECT user_id, count(*) AS travel_count, list(city ORDER BY stay_no) AS travel_array
    FROM user_stays
    GROUP BY user_id
) USING (user_id)
