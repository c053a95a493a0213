-- Strangers with at least two contacts in common.
-- uses: common_contact_counts, contact_pairs
SELECT * FROM common_contact_counts
ANTI JOIN contact_pairs ON u1 = user_left AND u2 = user_right
WHERE common_contacts >= 2
