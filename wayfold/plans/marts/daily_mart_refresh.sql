-- The control totals of the three marts.
-- uses: user_mart, zone_mart, friend_recommendations
SELECT
    'user_mart' AS mart, 1 AS run_order, count(*) AS row_count, count(DISTINCT act_city) AS places,
    coalesce(sum(travel_count), 0)::BIGINT AS total
FROM user_mart
UNION ALL
SELECT 'zone_mart', 2, count(*), count(DISTINCT zone_id), coalesce(sum(week_message), 0)::BIGINT
FROM zone_mart
UNION ALL
SELECT
    'friend_recommendations', 3, count(*), count(DISTINCT zone_id),
    (SELECT count(*) FROM (SELECT DISTINCT unnest([user_left, user_right]) FROM friend_recommendations))
FROM friend_recommendations
