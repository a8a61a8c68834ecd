-- Live and archived deliveries to the customer of the smallest delivery id.
WITH name AS (
    SELECT regexp_replace(upper(arg_min(company_name, id)), '^\s+|\s+$', '', 'g') AS key FROM delivery
)
SELECT 'delivery' AS source_table, id, document_number, document_genre, document_date, delivery_city, quantity, vehicle
FROM delivery, name WHERE regexp_replace(upper(company_name), '^\s+|\s+$', '', 'g') = name.key
UNION ALL
SELECT 'delivery_history', id, document_number, document_genre, document_date, delivery_city, quantity, vehicle
FROM delivery_history, name WHERE regexp_replace(upper(company_name), '^\s+|\s+$', '', 'g') = name.key
