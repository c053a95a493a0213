-- Each user's ten best recommendations.
-- uses: friend_candidates, common_contact_counts
SELECT
    user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY shared_channels DESC, common_contacts DESC, distance_km, candidate_id
    )::INT AS rank,
    candidate_id, shared_channels, common_contacts, distance_km
FROM (
    SELECT
        unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS candidate_id,
        shared_channels, coalesce(common_contacts, 0) AS common_contacts, distance_km
    FROM friend_candidates LEFT JOIN common_contact_counts USING (user_left, user_right)
)
QUALIFY rank <= 10
