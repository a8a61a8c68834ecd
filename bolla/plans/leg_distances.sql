-- Road distance of each leg between consecutive deliveries of a vehicle's day.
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
), legs AS (
    SELECT vehicle, delivery_date, id AS from_id, delivery_city AS from_city,
        lead(id) OVER w AS to_id, lead(delivery_city) OVER w AS to_city
    FROM delivery
    WINDOW w AS (PARTITION BY vehicle, delivery_date ORDER BY document_number, document_genre, id)
)
SELECT l.vehicle, l.delivery_date, l.from_id, l.to_id, l.from_city, l.to_city, CAST(round(CAST(s.metres AS DECIMAL(20,4)) * CAST(0.001 AS DECIMAL(4,3)), 2) AS DECIMAL(7,2)) AS distance
FROM legs l
LEFT JOIN best a ON a.place = regexp_replace(upper(l.from_city), '^\s+|\s+$', '', 'g')
LEFT JOIN best b ON b.place = regexp_replace(upper(l.to_city), '^\s+|\s+$', '', 'g')
LEFT JOIN shortest s
    ON s.from_lon = a.lon AND s.from_lat = a.lat AND s.to_lon = b.lon AND s.to_lat = b.lat
WHERE l.to_id IS NOT NULL
