-- For every day, the users last seen in each zone.
-- uses: zoned_events, log_calendar
SELECT day AS date, latest.zone_id, count(*) AS users, count(*) FILTER (WHERE latest.date = day) AS seen_that_day
FROM (
    SELECT day, first(struct_pack(zone_id, date) ORDER BY date DESC, datetime DESC NULLS LAST, event_id DESC) AS latest
    FROM zoned_events JOIN log_calendar ON date <= day
    WHERE message_from IS NOT NULL
    GROUP BY day, message_from
)
GROUP BY ALL
