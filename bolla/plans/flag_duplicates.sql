-- Archive rows checked as a batch against the live table.
WITH f AS (
    SELECT h.id,
        EXISTS (SELECT 1 FROM delivery d
                WHERE d.document_source = h.document_source AND d.page_number = h.page_number) AS sp,
        EXISTS (SELECT 1 FROM delivery d
                WHERE d.document_number = h.document_number AND d.document_genre = h.document_genre
                  AND year(d.document_date) = year(h.document_date)) AS ngy
    FROM delivery_history h
)
SELECT id, sp OR ngy AS is_duplicate,
    CASE WHEN sp AND ngy THEN 'both' WHEN sp THEN 'source_page' WHEN ngy THEN 'number_genre_year' END AS reason
FROM f
