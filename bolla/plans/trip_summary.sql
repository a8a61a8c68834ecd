-- Side-by-side trips of the first two roster plates, aligned by ordinal.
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
), plates AS (
    SELECT vehicle, row_number() OVER (ORDER BY vehicle) AS k
    FROM (SELECT m.vehicle AS vehicle FROM (SELECT unnest(members) AS m FROM depot_config WHERE config_name = 'main') WHERE m.vehicle IS NOT NULL)
), s0 AS (
    SELECT n.* FROM numbered n JOIN plates p ON p.vehicle = n.vehicle AND p.k = 1
), s1 AS (
    SELECT n.* FROM numbered n JOIN plates p ON p.vehicle = n.vehicle AND p.k = 2
)
SELECT coalesce(s0.row_num, s1.row_num) AS row_num,
    s0.document_number AS document_number_0,
    s0.document_date AS document_date_0,
    s0.delivery_city AS delivery_city_0,
    s0.delivery_date AS delivery_date_0,
    CAST(NULL AS VARCHAR) AS gap,
    s1.delivery_date AS delivery_date_1,
    s1.delivery_city AS delivery_city_1,
    s1.document_date AS document_date_1,
    s1.document_number AS document_number_1
FROM s0 FULL JOIN s1 ON s0.row_num = s1.row_num
