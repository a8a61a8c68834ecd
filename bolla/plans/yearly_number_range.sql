-- Per year: number range, rows, distinct numbers and missing count.
WITH all_rows AS (
    SELECT document_number, document_genre, document_date FROM delivery
    UNION ALL
    SELECT document_number, document_genre, document_date FROM delivery_history
)
SELECT CAST(year(document_date) AS INTEGER) AS document_year,
    min(document_number) AS min_num, max(document_number) AS max_num,
    count(*) AS documents, count(DISTINCT document_number) AS distinct_numbers,
    CAST(max(document_number) AS BIGINT) - min(document_number) + 1 - count(DISTINCT document_number) AS missing
FROM all_rows
GROUP BY year(document_date)
