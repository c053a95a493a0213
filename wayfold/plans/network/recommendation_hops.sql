-- The shortest chain of two-way contacts, up to four, between the users of each recommendation.
-- uses: friend_candidates, contact_lists
WITH RECURSIVE walks AS (
    SELECT user_left AS origin, user_left AS user_id, 0 AS steps FROM friend_candidates
    UNION
    SELECT origin, contact_id, steps + 1 FROM walks JOIN contact_lists USING (user_id) WHERE mutual AND steps < 4
)
SELECT user_left, user_right, min(steps) AS hops
FROM friend_candidates LEFT JOIN walks ON origin = user_left AND user_id = user_right
GROUP BY user_left, user_right
