-- Weekly and monthly counts per zone, with one event per actor, day and position.
-- uses: zoned_events
SELECT
    month, week, zone_id,
    count(message_id) AS week_message,
    count(reaction_from) AS week_reaction,
    count(subscription_user) AS week_subscription,
    count(actor) FILTER (WHERE nth = 1) AS week_user,
    sum(week_message) OVER zone_month::BIGINT AS month_message,
    sum(week_reaction) OVER zone_month::BIGINT AS month_reaction,
    sum(week_subscription) OVER zone_month::BIGINT AS month_subscription,
    sum(week_user) OVER zone_month::BIGINT AS month_user
FROM (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY date, datetime NULLS FIRST, event_id) AS nth
    FROM (FROM zoned_events QUALIFY row_number() OVER (PARTITION BY actor, date, lat, lon ORDER BY event_id) = 1)
)
GROUP BY month, week, zone_id
WINDOW zone_month AS (PARTITION BY month, zone_id)
