-- Senders with twenty times the median's messages and ten per active day, of whose recipients under half write back.
-- uses: flat_events, contact_lists
SELECT
    message_from AS user_id, count(*) AS messages, count(*) / sum(count(*)) OVER () AS message_share,
    count(DISTINCT date) AS active_days, count(DISTINCT contact_id) AS recipients,
    count(DISTINCT contact_id) FILTER (WHERE mutual) AS answered
FROM flat_events LEFT JOIN contact_lists AS known ON known.user_id = message_from AND contact_id = message_to
WHERE message_from IS NOT NULL
GROUP BY message_from
QUALIFY messages >= 20 * median(messages) OVER () AND messages >= 10 * active_days AND 2 * answered < recipients
