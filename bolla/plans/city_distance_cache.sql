-- Per city: distinct stored distances (NULL counts) and the reusable one.
SELECT delivery_city, count(*) AS n_values, count(*) = 1 AS hit,
    CASE WHEN count(*) = 1 THEN max(distance) END AS distance
FROM (SELECT DISTINCT delivery_city, distance FROM delivery)
GROUP BY delivery_city
