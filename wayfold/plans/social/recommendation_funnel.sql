-- Per zone, the pairs that each recommendation rule leaves.
-- uses: last_location, near_pairs, near_pairs_sharing_channel, friend_candidates
SELECT
    zone_id, count(*) AS users,
    sum((SELECT count(*) FROM near_pairs WHERE user_left = user_id))::BIGINT AS nearby,
    sum((SELECT count(*) FROM near_pairs_sharing_channel WHERE user_left = user_id))::BIGINT AS sharing_channel,
    sum((SELECT count(*) FROM friend_candidates WHERE user_left = user_id))::BIGINT AS recommended,
    count(*) FILTER (WHERE user_id IN (SELECT unnest([user_left, user_right]) FROM friend_candidates)) AS users_served
FROM last_location
GROUP BY zone_id
