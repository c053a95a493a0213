-- Nearby users who never wrote to each other, with the left user's zone and whether they share a channel.
-- uses: near_pairs, last_location, co_subscribers, contact_pairs
SELECT user_left, user_right, zone_id, shared_channels IS NOT NULL AS recommended
FROM near_pairs
JOIN last_location ON user_id = user_left
LEFT JOIN co_subscribers USING (user_left, user_right)
ANTI JOIN contact_pairs ON u1 = user_left AND u2 = user_right
