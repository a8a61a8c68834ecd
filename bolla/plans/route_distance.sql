-- Depot-to-city road distance in km through gazetteer and routes.
WITH ranked AS (
    SELECT regexp_replace(upper(address), '^\s+|\s+$', '', 'g') AS place, lon, lat,
        row_number() OVER (PARTITION BY regexp_replace(upper(address), '^\s+|\s+$', '', 'g') ORDER BY rank, lon, lat) AS rn
    FROM gazetteer
    WHERE country = 'IT'
), best AS (
    SELECT place, lon, lat FROM ranked WHERE rn = 1
), shortest AS (
    SELECT from_lon, from_lat, to_lon, to_lat, min(metres) AS metres
    FROM routes
    GROUP BY from_lon, from_lat, to_lon, to_lat
), depot AS (
    SELECT departure_coords[1] AS dlon, departure_coords[2] AS dlat FROM depot_config WHERE config_name = 'main'
), cities AS (
    SELECT DISTINCT delivery_city FROM delivery
)
SELECT c.delivery_city, b.lon, b.lat, CAST(round(CAST(s.metres AS DECIMAL(20,4)) * CAST(0.001 AS DECIMAL(4,3)), 2) AS DECIMAL(7,2)) AS distance
FROM cities c
LEFT JOIN best b ON b.place = regexp_replace(upper(c.delivery_city), '^\s+|\s+$', '', 'g')
CROSS JOIN depot
LEFT JOIN shortest s
    ON s.from_lon = depot.dlon AND s.from_lat = depot.dlat AND s.to_lon = b.lon AND s.to_lat = b.lat
