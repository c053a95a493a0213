-- Nearby users who follow a common channel.
-- uses: near_pairs, co_subscribers
SELECT * FROM near_pairs JOIN co_subscribers USING (user_left, user_right)
