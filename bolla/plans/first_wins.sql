-- First page per (number, genre, year) wins; later ones are duplicates.
SELECT id,
    row_number() OVER (
        PARTITION BY document_number, document_genre, year(document_date)
        ORDER BY document_source, page_number, id
    ) > 1 AS is_duplicate
FROM delivery_history
