-- The streamed recommendations are those of the whole log.
-- uses: friend_recommendations
SELECT * FROM friend_recommendations
