-- Each user's unbroken runs in one city.
-- uses: message_trails
SELECT
    user_id, stay_no, city, min(date) AS start_date, max(date) AS end_date,
    (max(date) - min(date))::INT AS days, count(*) AS messages
FROM message_trails
GROUP BY user_id, stay_no, city
