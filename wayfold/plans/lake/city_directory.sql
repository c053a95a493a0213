-- The city directory in radians, with unusable rows marked.
-- uses: parsed_cities
SELECT
    zone_id, city,
    CASE WHEN usable THEN radians(lat) END AS city_lat,
    CASE WHEN usable THEN radians(lon) END AS city_lon,
    timezone, usable
FROM parsed_cities
