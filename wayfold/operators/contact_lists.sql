-- Each user's contacts.
-- uses: contact_pairs
SELECT u1 AS user_id, u2 AS contact_id, mutual FROM contact_pairs
UNION ALL
SELECT u2, u1, mutual FROM contact_pairs
