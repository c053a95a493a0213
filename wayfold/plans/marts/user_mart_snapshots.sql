-- The user mart from the events dated up to each month end.
-- uses: zoned_events
WITH trails AS (
    SELECT as_of, message_from AS user_id, date, datetime, local_time, city
    FROM zoned_events JOIN (SELECT DISTINCT last_day(date) AS as_of FROM geo_events) ON date <= as_of
    WHERE message_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, message_from, datetime ORDER BY distance_km, event_id) = 1
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY as_of, user_id ORDER BY datetime NULLS FIRST) AS nth,
        row_number() OVER (PARTITION BY as_of, user_id, city ORDER BY datetime NULLS FIRST) AS nth_there
    FROM trails
), stays AS (
    SELECT
        as_of, user_id, city, min(nth) AS began, max(date) AS end_date, max(date) - min(date) AS days,
        last(local_time ORDER BY nth) AS local_time
    FROM numbered
    GROUP BY as_of, user_id, city, nth - nth_there
)
SELECT
    as_of, user_id, last(city ORDER BY began) AS act_city, last(local_time ORDER BY began) AS local_time,
    last(city ORDER BY end_date, began) FILTER (WHERE days >= 27) AS home_city,
    count(*) AS travel_count, list(city ORDER BY began) AS travel_array
FROM stays
GROUP BY as_of, user_id
