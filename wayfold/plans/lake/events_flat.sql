-- One typed row per event.
-- uses: flat_events
SELECT
    event_id, date, month, week,
    CASE WHEN located THEN lat END AS lat,
    CASE WHEN located THEN lon END AS lon,
    message_id, message_from, message_to, message_ts, datetime,
    reaction_from, subscription_user, subscription_channel, actor,
    (message_id IS NOT NULL)::INT AS is_msg,
    (reaction_from IS NOT NULL)::INT AS is_react,
    (subscription_user IS NOT NULL)::INT AS is_sub
FROM flat_events
