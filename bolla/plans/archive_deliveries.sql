-- Deliveries of closed years, and whether the archive can take each of them.
WITH closed AS (
    SELECT * FROM delivery
    WHERE document_date < make_date((SELECT max(year(delivery_date)) FROM delivery), 1, 1)
), numbers AS (
    SELECT document_number, document_genre, document_date FROM closed
    UNION ALL
    SELECT document_number, document_genre, document_date FROM delivery_history
), pages AS (
    SELECT document_source, page_number FROM closed
    UNION ALL
    SELECT document_source, page_number FROM delivery_history
)
SELECT id,
    (SELECT count(*) FROM numbers n
     WHERE n.document_number = c.document_number AND n.document_genre = c.document_genre AND n.document_date = c.document_date) <= 1
    AND (SELECT count(*) FROM pages p WHERE p.document_source = c.document_source AND p.page_number = c.page_number) <= 1 AS archived
FROM closed c
