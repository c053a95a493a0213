-- Each user's five nearest users.
-- uses: user_distances
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, other)::INT AS rank,
    other AS neighbour_id, distance_km
FROM user_distances
WHERE user_id <> other
QUALIFY rank <= 5
