-- The latest monthly overview as display text.
SELECT format('{:,}', document_number) AS document_number,
    strftime(document_date, '%d/%m') AS document_date,
    company_name, delivery_city,
    format('{:,}', quantity) AS quantity,
    strftime(delivery_date, '%d/%m') AS delivery_date,
    vehicle
FROM delivery, (SELECT max(delivery_date) AS last FROM delivery) p
WHERE year(delivery_date) = year(p.last) AND month(delivery_date) = month(p.last)
