-- One trip per vehicle and day: the farthest delivery, unknown distance first.
WITH eligible AS (
    SELECT * FROM delivery
    WHERE year(delivery_date) = (SELECT max(year(delivery_date)) FROM delivery)
      AND vehicle_driver IS NOT NULL
      AND vehicle_driver NOT IN (SELECT DISTINCT m.driver FROM (SELECT unnest(members) AS m FROM depot_config WHERE config_name = 'main') WHERE m.vehicle IS NULL AND m.driver IS NOT NULL)
), trips AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY delivery_date, vehicle
            ORDER BY distance DESC NULLS FIRST, document_number, document_genre, id) AS rnk
        FROM eligible)
    WHERE rnk = 1
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY vehicle ORDER BY delivery_date) AS INTEGER) AS row_num
    FROM trips
)
SELECT delivery_date, vehicle, id, document_number, delivery_city, distance FROM trips
