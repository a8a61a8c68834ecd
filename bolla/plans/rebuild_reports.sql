-- Documents and quantity of every day of the months that have live or archived deliveries.
WITH record AS (
    SELECT delivery_date, quantity FROM delivery
    UNION ALL
    SELECT delivery_date, quantity FROM delivery_history h
    WHERE NOT EXISTS (
        SELECT 1 FROM delivery d
        WHERE d.document_number = h.document_number AND d.document_genre = h.document_genre AND d.document_date = h.document_date)
), days AS (
    SELECT CAST(unnest(generate_series(first, last_day(first), INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM (SELECT DISTINCT date_trunc('month', delivery_date)::DATE AS first FROM record WHERE delivery_date IS NOT NULL)
)
SELECT calendar_date, count(delivery_date) AS documents, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM days LEFT JOIN record ON delivery_date = calendar_date
GROUP BY calendar_date
