-- Nearby co-subscribers who never wrote to each other.
-- uses: near_pairs, co_subscribers, contact_pairs
SELECT user_left, user_right, distance_km, shared_channels
FROM near_pairs
JOIN co_subscribers USING (user_left, user_right)
ANTI JOIN contact_pairs ON u1 = user_left AND u2 = user_right
