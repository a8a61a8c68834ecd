-- Missing document numbers per year, with month and discard flag.
WITH all_rows AS (
    SELECT document_number, document_genre, document_date FROM delivery
    UNION ALL
    SELECT document_number, document_genre, document_date FROM delivery_history
), bounds AS (
    SELECT year(document_date) AS y, min(document_number) AS lo, max(document_number) AS hi
    FROM all_rows GROUP BY year(document_date)
), series AS (
    SELECT y, unnest(generate_series(lo, hi)) AS n FROM bounds
), present AS (
    SELECT DISTINCT year(document_date) AS y, document_number AS n FROM all_rows
), missing AS (
    SELECT s.y, s.n FROM series s ANTI JOIN present p ON s.y = p.y AND s.n = p.n
), discard_msg AS (
    SELECT id,
        TRY_CAST(NULLIF(CASE WHEN strpos(message_text, '[number: ') > 0 AND strpos(message_text, ', genre: ') >= strpos(message_text, '[number: ') + 9 THEN substring(message_text, strpos(message_text, '[number: ') + 9, strpos(message_text, ', genre: ') - (strpos(message_text, '[number: ') + 9)) END, 'None') AS INTEGER) AS document_number,
        NULLIF(CASE WHEN strpos(message_text, ', genre: ') > 0 AND strpos(message_text, ', date: ') >= strpos(message_text, ', genre: ') + 9 THEN substring(message_text, strpos(message_text, ', genre: ') + 9, strpos(message_text, ', date: ') - (strpos(message_text, ', genre: ') + 9)) END, 'None') AS document_genre,
        TRY_CAST(NULLIF(CASE WHEN strpos(message_text, ', date: ') > 0 AND strpos(message_text, ']') >= strpos(message_text, ', date: ') + 8 THEN substring(message_text, strpos(message_text, ', date: ') + 8, strpos(message_text, ']') - (strpos(message_text, ', date: ') + 8)) END, 'None') AS DATE) AS document_date,
        trim(CASE WHEN strpos(message_text, 'for error on ') > 0 AND strpos(message_text, '[number: ') >= strpos(message_text, 'for error on ') + 13 THEN substring(message_text, strpos(message_text, 'for error on ') + 13, strpos(message_text, '[number: ') - (strpos(message_text, 'for error on ') + 13)) END) AS error,
        CASE WHEN strpos(message_text, 'of doc ') > 0 AND strpos(message_text, ' discarded') >= strpos(message_text, 'of doc ') + 7 THEN substring(message_text, strpos(message_text, 'of doc ') + 7, strpos(message_text, ' discarded') - (strpos(message_text, 'of doc ') + 7)) END AS document_source,
        TRY_CAST(CASE WHEN strpos(message_text, 'Page ') > 0 AND strpos(message_text, ' of doc ') >= strpos(message_text, 'Page ') + 5 THEN substring(message_text, strpos(message_text, 'Page ') + 5, strpos(message_text, ' of doc ') - (strpos(message_text, 'Page ') + 5)) END AS INTEGER) AS page_number
    FROM delivery_warning
    WHERE message_genre = 'DISCARD' AND status
), gaps AS (
    SELECT CAST(m.n AS INTEGER) AS document_number, CAST(m.y AS INTEGER) AS document_year,
        CAST((SELECT max(month(a.document_date)) FROM all_rows a
              WHERE year(a.document_date) = m.y AND a.document_number < m.n) AS INTEGER) AS document_month,
        EXISTS (SELECT 1 FROM discard_msg dm
                WHERE dm.document_number = m.n AND year(dm.document_date) = m.y) AS is_discard
    FROM missing m
)
SELECT document_number, document_year, document_month, is_discard FROM gaps
