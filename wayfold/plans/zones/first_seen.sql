-- Each user's first located event beside their logged registration.
-- uses: zoned_events, flat_events
SELECT
    actor AS user_id, event_id, date AS first_date, zone_id, registered_on,
    (date - registered_on)::INT AS days_to_first
FROM zoned_events
LEFT JOIN (SELECT registration_user AS actor, min(date) AS registered_on FROM flat_events GROUP BY 1) USING (actor)
WHERE actor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY date, datetime NULLS FIRST, event_id) = 1
