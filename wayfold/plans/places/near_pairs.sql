-- Users whose last positions are within 1 km.
-- uses: user_distances
SELECT user_id AS user_left, other AS user_right, distance_km
FROM user_distances
WHERE user_id < other AND distance_km <= 1
