-- Circles of users connected by two-way conversations.
-- uses: contact_lists
WITH RECURSIVE reached AS (
    SELECT user_id, user_id AS origin FROM contact_lists WHERE mutual
    UNION
    SELECT contact_id, origin FROM reached JOIN contact_lists USING (user_id) WHERE mutual AND origin < contact_id
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
