-- Long stays that follow a long stay in another city.
-- uses: user_stays
SELECT
    user_id, stay_no, lag(city) OVER homes AS from_city, city AS to_city,
    lag(end_date) OVER homes AS left_on, start_date AS arrived_on,
    stay_no - lag(stay_no) OVER homes - 1 AS stays_between
FROM user_stays
WHERE days >= 27
WINDOW homes AS (PARTITION BY user_id ORDER BY stay_no)
QUALIFY from_city <> to_city
