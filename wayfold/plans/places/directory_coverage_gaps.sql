-- Places close to events that are far from every city.
-- uses: zoned_events, nearest_place
SELECT place_id, place, count(*) AS events, count(DISTINCT actor) AS users, avg(e.distance_km) AS mean_city_km
FROM zoned_events AS e JOIN nearest_place AS p USING (event_id)
WHERE e.distance_km > 50 AND p.distance_km <= 10
GROUP BY place_id, place
