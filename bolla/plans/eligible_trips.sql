-- Latest year's deliveries that count for the trip report.
WITH eligible AS (
    SELECT * FROM delivery
    WHERE year(delivery_date) = (SELECT max(year(delivery_date)) FROM delivery)
      AND vehicle_driver IS NOT NULL
      AND vehicle_driver NOT IN (SELECT DISTINCT m.driver FROM (SELECT unnest(members) AS m FROM depot_config WHERE config_name = 'main') WHERE m.vehicle IS NULL AND m.driver IS NOT NULL)
)
SELECT id, document_number, document_genre, delivery_date, vehicle, vehicle_driver, distance FROM eligible
