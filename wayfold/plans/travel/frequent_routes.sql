-- Sequences of three cities that at least two users travelled.
-- uses: user_stays
SELECT
    city_1, city_2, city_3, count(DISTINCT user_id) AS users, count(*) AS passages,
    count(*) / sum(count(*)) OVER (PARTITION BY city_1, city_2) AS confidence
FROM (
    SELECT user_id, city AS city_1, lead(city) OVER trail AS city_2, lead(city, 2) OVER trail AS city_3
    FROM user_stays
    WINDOW trail AS (PARTITION BY user_id ORDER BY stay_no)
)
WHERE city_3 IS NOT NULL
GROUP BY city_1, city_2, city_3
QUALIFY users >= 2
