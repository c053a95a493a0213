-- All pairs of users with a contact in common.
-- uses: contact_lists
SELECT a.contact_id AS user_left, b.contact_id AS user_right, count(*) AS common_contacts, sum(1 / ln(degree)) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS degree FROM contact_lists) AS a
JOIN contact_lists AS b ON a.user_id = b.user_id AND a.contact_id < b.contact_id
GROUP BY ALL
