-- Each event once, in flat columns, with its actor and whether it has a valid position.
SELECT DISTINCT
    event_id, date, lat, lon, event.* EXCLUDE (message),
    coalesce(event.message_from, event.reaction_from, event.subscription_user) AS actor,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located,
    date_trunc('month', date)::DATE AS month,
    date_trunc('week', date)::DATE AS week
FROM geo_events
