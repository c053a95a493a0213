-- Per day, the events that show each fault.
-- uses: flat_events
SELECT
    date,
    count(*) AS events,
    (SELECT count(*) FROM geo_events AS raw WHERE raw.date = e.date) - count(*) AS repeats,
    count(*) FILTER (WHERE lat IS NULL AND lon IS NULL) AS no_position,
    count(*) FILTER (WHERE (lat IS NULL) <> (lon IS NULL)) AS half_position,
    count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT located) AS bad_position,
    count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_position,
    count(*) FILTER (WHERE actor IS NULL) AS no_actor,
    count(*) FILTER (WHERE list_count([message_id, reaction_from, subscription_user]) >= 2) AS mixed_kind,
    count(*) FILTER (WHERE datetime IS NULL) AS no_time,
    count(*) FILTER (WHERE datetime::DATE < date) AS filed_late,
    count(*) FILTER (WHERE datetime::DATE > date) AS clock_ahead
FROM flat_events AS e
GROUP BY date
