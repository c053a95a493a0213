-- Direct messages per month between the zones of sender and recipient.
-- uses: zoned_events, whereabouts
SELECT
    e.month, e.zone_id AS from_zone, seen.zone_id AS to_zone,
    count(*) AS messages, count(DISTINCT (e.message_from, e.message_to)) AS user_pairs
FROM (FROM zoned_events WHERE message_from <> message_to AND datetime IS NOT NULL) AS e
ASOF JOIN whereabouts AS seen ON seen.user_id = e.message_to AND e.datetime >= seen.datetime
GROUP BY ALL
