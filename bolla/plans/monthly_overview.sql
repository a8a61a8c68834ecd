-- Deliveries of the latest delivery month.
SELECT document_number, document_date, company_name, delivery_city, quantity, delivery_date, vehicle
FROM delivery, (SELECT max(delivery_date) AS last FROM delivery) p
WHERE year(delivery_date) = year(p.last) AND month(delivery_date) = month(p.last)
