-- The city of each user's latest long stay.
-- uses: user_stays
SELECT user_id, city AS home_city
FROM user_stays
WHERE days >= 27
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY end_date DESC, stay_no DESC) = 1
