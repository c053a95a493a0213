-- Users who exchanged direct messages, with counts per direction.
-- uses: flat_events
SELECT
    least(message_from, message_to) AS u1, greatest(message_from, message_to) AS u2,
    count(*) FILTER (WHERE message_from < message_to) AS sent_by_u1,
    count(*) FILTER (WHERE message_from > message_to) AS sent_by_u2,
    sent_by_u1 > 0 AND sent_by_u2 > 0 AS mutual,
    min(date) AS first_date, max(date) AS last_date
FROM flat_events
WHERE message_from <> message_to
GROUP BY 1, 2
