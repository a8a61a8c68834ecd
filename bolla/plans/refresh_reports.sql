-- Rows of every month touched in the last recording day.
WITH touched AS (
    SELECT DISTINCT year(delivery_date) AS y, month(delivery_date) AS m
    FROM delivery, (SELECT date_trunc('day', max(recording_date)) + INTERVAL 1 DAY AS as_of FROM delivery) a
    WHERE recording_date >= a.as_of - INTERVAL 1 DAY AND recording_date < a.as_of
)
SELECT CAST(year(d.delivery_date) AS INTEGER) AS year, CAST(month(d.delivery_date) AS INTEGER) AS month,
    d.document_number, d.document_date, d.company_name, d.delivery_city, d.quantity, d.delivery_date, d.vehicle
FROM delivery d JOIN touched t ON year(d.delivery_date) = t.y AND month(d.delivery_date) = t.m
