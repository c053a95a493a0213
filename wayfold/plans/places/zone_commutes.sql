-- The way from home to work, by the zone of the home.
-- uses: home_and_work_places, usable_places, parsed_cities
WITH sites AS (
    SELECT place_id, p.lat, p.lon, first(zone_id ORDER BY
        pow(sin(radians(p.lat - c.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(p.lon - c.lon) / 2), 2), zone_id
    ) AS zone_id
    FROM usable_places AS p JOIN parsed_cities AS c ON c.usable
    GROUP BY place_id, p.lat, p.lon
)
SELECT
    a.zone_id, count(*) AS users,
    count(*) FILTER (WHERE a.place_id <> b.place_id) AS commuters,
    count(*) FILTER (WHERE a.zone_id <> b.zone_id) AS leaving_zone,
    avg(12742 * asin(sqrt(least(1,
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
    )))) FILTER (WHERE a.place_id <> b.place_id) AS mean_commute_km
FROM home_and_work_places
JOIN sites AS a ON a.place_id = home_place_id
JOIN sites AS b ON b.place_id = work_place_id
GROUP BY a.zone_id
