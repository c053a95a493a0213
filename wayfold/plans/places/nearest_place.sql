-- Each located event's nearest usable place.
-- uses: flat_events, usable_places
SELECT event_id, place_id, place, best.km AS distance_km
FROM (
    SELECT event_id, min({km: 12742 * asin(sqrt(least(1,
        pow(sin(radians(e.lat - p.lat) / 2), 2)
        + cos(radians(e.lat)) * cos(radians(p.lat)) * pow(sin(radians(e.lon - p.lon) / 2), 2)
    ))), id: place_id}) AS best
    FROM flat_events AS e JOIN usable_places AS p ON e.located
    GROUP BY event_id
)
JOIN usable_places ON place_id = best.id
