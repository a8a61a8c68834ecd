-- Months with deliveries recorded in the day before the end of the last recording day.
SELECT DISTINCT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month
FROM delivery, (SELECT date_trunc('day', max(recording_date)) + INTERVAL 1 DAY AS as_of FROM delivery) a
WHERE recording_date >= a.as_of - INTERVAL 1 DAY AND recording_date < a.as_of
