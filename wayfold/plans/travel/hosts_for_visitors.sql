-- Users away from home, each with the two-way contacts who live in the visited city and are there now.
-- uses: user_mart, contact_lists
SELECT visitor.user_id, host.user_id AS host_id, visitor.act_city AS city
FROM user_mart AS visitor
JOIN contact_lists AS known ON known.user_id = visitor.user_id AND mutual
JOIN user_mart AS host ON host.user_id = contact_id
WHERE visitor.home_city <> visitor.act_city AND host.home_city = visitor.act_city AND host.act_city = host.home_city
