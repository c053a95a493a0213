-- Each user's path length, radius of gyration and spread over cities.
-- uses: message_trails
WITH summed AS (
    SELECT *,
        sum(cos(radians(lat)) * cos(radians(lon))) OVER trail AS x,
        sum(cos(radians(lat)) * sin(radians(lon))) OVER trail AS y,
        sum(sin(radians(lat))) OVER trail AS z,
        count(*) OVER (PARTITION BY user_id, city) / count(*) OVER trail AS city_share
    FROM message_trails
    WINDOW trail AS (PARTITION BY user_id)
), centred AS (
    SELECT *, degrees(atan2(z, sqrt(x * x + y * y))) AS centre_lat, degrees(atan2(y, x)) AS centre_lon,
        12742 * asin(sqrt(least(1,
            pow(sin(radians(lat - centre_lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(centre_lat)) * pow(sin(radians(lon - centre_lon) / 2), 2)
        ))) AS centre_km
    FROM summed
)
SELECT
    user_id, count(*) AS messages, count(DISTINCT city) AS cities,
    sum(CASE WHEN before IS NULL THEN 0 ELSE 12742 * asin(sqrt(least(1,
        pow(sin(radians(before.lat - lat) / 2), 2)
        + cos(radians(before.lat)) * cos(radians(lat)) * pow(sin(radians(before.lon - lon) / 2), 2)
    ))) END) AS path_km,
    CASE WHEN max(sqrt(x * x + y * y + z * z)) <= 1e-15 * count(*) THEN NULL
         WHEN sqrt(avg(centre_km * centre_km)) < 0.001 THEN 0
         ELSE sqrt(avg(centre_km * centre_km)) END AS gyration_km,
    avg(log2(1 / city_share)) AS city_entropy
FROM centred
GROUP BY user_id
