-- Distance of each quarantined page: own, else cached per city, else by road.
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
), cache AS (
    SELECT delivery_city, count(*) = 1 AS hit, CASE WHEN count(*) = 1 THEN max(distance) END AS distance
    FROM (SELECT DISTINCT delivery_city, distance FROM delivery)
    GROUP BY delivery_city
), routed AS (
    SELECT c.delivery_city, CAST(round(CAST(s.metres AS DECIMAL(20,4)) * CAST(0.001 AS DECIMAL(4,3)), 2) AS DECIMAL(7,2)) AS distance
    FROM (SELECT DISTINCT delivery_city FROM delivery_discard WHERE delivery_city IS NOT NULL) c
    LEFT JOIN best b ON b.place = regexp_replace(upper(c.delivery_city), '^\s+|\s+$', '', 'g')
    CROSS JOIN depot
    LEFT JOIN shortest s
        ON s.from_lon = depot.dlon AND s.from_lat = depot.dlat AND s.to_lon = b.lon AND s.to_lat = b.lat
)
SELECT d.id,
    CAST(CASE WHEN d.distance IS NOT NULL AND d.distance <> 0 THEN d.distance
              WHEN c.hit THEN c.distance
              ELSE r.distance END AS DECIMAL(7,2)) AS distance,
    CASE WHEN d.distance IS NOT NULL AND d.distance <> 0 THEN 'kept'
         WHEN c.hit THEN 'cache'
         ELSE 'route' END AS origin
FROM delivery_discard d
LEFT JOIN cache c ON c.delivery_city = d.delivery_city
LEFT JOIN routed r ON r.delivery_city = d.delivery_city
WHERE d.delivery_city IS NOT NULL
