-- Each user's usual places at night and in working hours.
-- uses: zoned_events, nearest_place
SELECT
    actor AS user_id,
    first(place_id ORDER BY nights DESC, place_id) FILTER (WHERE nights > 0) AS home_place_id,
    max(nights) AS home_days,
    first(place_id ORDER BY shifts DESC, place_id) FILTER (WHERE shifts > 0) AS work_place_id,
    max(shifts) AS work_days
FROM (
    SELECT
        actor, place_id,
        count(DISTINCT local_time::DATE) FILTER (WHERE hour(local_time) NOT BETWEEN 6 AND 19) AS nights,
        count(DISTINCT local_time::DATE)
            FILTER (WHERE hour(local_time) BETWEEN 9 AND 16 AND isodow(local_time) <= 5) AS shifts
    FROM zoned_events JOIN nearest_place USING (event_id)
    GROUP BY actor, place_id
)
WHERE actor IS NOT NULL AND nights + shifts > 0
GROUP BY actor
