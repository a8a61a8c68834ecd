-- Best-ranked Italian gazetteer hit per delivery city.
WITH ranked AS (
    SELECT regexp_replace(upper(address), '^\s+|\s+$', '', 'g') AS place, lon, lat,
        row_number() OVER (PARTITION BY regexp_replace(upper(address), '^\s+|\s+$', '', 'g') ORDER BY rank, lon, lat) AS rn
    FROM gazetteer
    WHERE country = 'IT'
), best AS (
    SELECT place, lon, lat FROM ranked WHERE rn = 1
), cities AS (
    SELECT DISTINCT delivery_city FROM delivery
)
SELECT c.delivery_city, b.lon, b.lat
FROM cities c LEFT JOIN best b ON b.place = regexp_replace(upper(c.delivery_city), '^\s+|\s+$', '', 'g')
