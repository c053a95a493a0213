-- Every row of the city directory with its coordinates in degrees and its time zones.
SELECT
    id AS zone_id, city, lat, lon,
    coalesce(city IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180, false) AS usable,
    map.timezone IS NOT NULL AS mapped,
    coalesce(map.timezone, 'Australia/Sydney') AS timezone,
    CASE WHEN map.major THEN map.timezone ELSE 'Australia/Sydney' END AS short_timezone
FROM (
    SELECT
        id, city,
        try_cast(regexp_extract(replace(lat, ',', '.'), '^ *([+-]?[0-9]*[.]?[0-9]*) *$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(replace(lng, ',', '.'), '^ *([+-]?[0-9]*[.]?[0-9]*) *$', 1) AS DOUBLE) AS lon
    FROM geo_cities
)
LEFT JOIN city_timezones AS map USING (city)
