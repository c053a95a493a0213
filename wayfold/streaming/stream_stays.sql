-- The streamed stays are those of the whole log.
-- uses: user_stays
SELECT * FROM user_stays
