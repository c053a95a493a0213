-- The control totals by place of one day's user and zone marts, and of the recommendations over all days.
-- uses: user_mart_one_day, zone_mart_one_day, friend_recommendations
SELECT 'user_mart' AS mart, act_city AS place, count(*) AS row_count, sum(travel_count)::BIGINT AS total
FROM user_mart_one_day
GROUP BY ALL
UNION ALL
SELECT 'zone_mart', zone_id, count(*), sum(week_message)::BIGINT
FROM zone_mart_one_day
GROUP BY ALL
UNION ALL
SELECT 'friend_recommendations', zone_id, count(*) // 2, count(DISTINCT user_id)
FROM (SELECT zone_id, unnest([user_left, user_right]) AS user_id FROM friend_recommendations)
GROUP BY ALL
