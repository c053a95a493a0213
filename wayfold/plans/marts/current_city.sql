-- The city and local time of each user's last message.
-- uses: message_trails
SELECT user_id, city AS act_city, local_time
FROM message_trails
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC NULLS LAST) = 1
