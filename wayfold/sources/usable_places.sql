-- The places that have a name and a position, with their coordinates in degrees.
SELECT *
FROM (
    SELECT
        id AS place_id, place,
        try_cast(regexp_extract(replace(lat, ',', '.'), '^ *([+-]?[0-9]*[.]?[0-9]*) *$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(replace(lng, ',', '.'), '^ *([+-]?[0-9]*[.]?[0-9]*) *$', 1) AS DOUBLE) AS lon
    FROM geo_places
)
WHERE place IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
