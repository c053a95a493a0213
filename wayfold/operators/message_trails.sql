-- One located message per sender and instant, with the message before it and the number of its stay.
-- uses: zoned_events
SELECT
    *, count(*) FILTER (WHERE city <> before.city) OVER (PARTITION BY user_id ORDER BY datetime NULLS FIRST) AS stay_no
FROM (
    SELECT *, lag({city: city, datetime: datetime, lat: lat, lon: lon})
        OVER (PARTITION BY user_id ORDER BY datetime NULLS FIRST) AS before
    FROM (
        SELECT message_from AS user_id, event_id, date, month, datetime, local_time, city, lat, lon
        FROM zoned_events
        WHERE message_from IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY message_from, datetime ORDER BY distance_km, event_id) = 1
    )
)
