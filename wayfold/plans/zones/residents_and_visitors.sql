-- Each city's monthly senders by where they live.
-- uses: zoned_events, home_city
SELECT
    month, city,
    count(DISTINCT message_from) FILTER (WHERE home.home_city = city) AS residents,
    count(DISTINCT message_from) FILTER (WHERE home.home_city <> city) AS visitors,
    count(DISTINCT message_from) FILTER (WHERE home.home_city IS NULL) AS no_home,
    count(*) FILTER (WHERE home.home_city <> city) / count(*) AS visitor_message_share
FROM zoned_events
LEFT JOIN home_city AS home ON user_id = message_from
WHERE message_from IS NOT NULL
GROUP BY month, city
