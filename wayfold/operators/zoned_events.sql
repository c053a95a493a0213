-- Each located event with its nearest usable city.
-- uses: flat_events, parsed_cities
SELECT
    e.*, c.zone_id, c.city, c.timezone, c.short_timezone, best.km AS distance_km,
    timezone(c.timezone, timezone('UTC', e.datetime)) AS local_time
FROM (
    SELECT e.event_id, min({km: 12742 * asin(sqrt(least(1,
        pow(sin(radians(e.lat - c.lat) / 2), 2)
        + cos(radians(e.lat)) * cos(radians(c.lat)) * pow(sin(radians(e.lon - c.lon) / 2), 2)
    ))), id: c.zone_id}) AS best
    FROM flat_events AS e JOIN parsed_cities AS c ON e.located AND c.usable
    GROUP BY e.event_id
)
JOIN flat_events AS e USING (event_id)
JOIN parsed_cities AS c ON c.zone_id = best.id
