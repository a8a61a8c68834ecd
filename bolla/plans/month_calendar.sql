-- Every date of each month that has deliveries.
WITH months AS (
    SELECT DISTINCT make_date(year(delivery_date), month(delivery_date), 1) AS first_day FROM delivery
), days AS (
    SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day(first_day) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM months
)
SELECT CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
    CAST(day(calendar_date) AS INTEGER) AS day, calendar_date
FROM days
