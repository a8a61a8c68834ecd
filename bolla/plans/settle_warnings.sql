-- Open gap and discard warnings whose document has been stored or archived since.
WITH stored AS (
    SELECT document_number, document_genre, year(document_date) AS document_year, document_source, page_number FROM delivery
    UNION ALL
    SELECT document_number, document_genre, year(document_date), document_source, page_number FROM delivery_history
), pages AS (
    SELECT document_source, page_number FROM stored
    UNION ALL
    SELECT regexp_extract(document_source, '^(.*?)_P\d{3}', 1) || '.pdf', TRY_CAST(regexp_extract(document_source, '_P(\d{3})', 1) AS INTEGER)
    FROM stored WHERE regexp_full_match(document_source, '\d{4}_\d{2}_DDT_\d{4}_\d{4}(_P\d{3})+\.pdf')
), gap AS (
    SELECT id, message_genre, TRY_CAST(regexp_extract(message_text, 'number (\d+) of', 1) AS INTEGER) AS n,
        TRY_CAST(regexp_extract(message_text, 'year (\d+)$', 1) AS INTEGER) AS y
    FROM delivery_warning
    WHERE message_genre = 'GAP' AND status AND regexp_full_match(message_text, 'Found gap for doc number \d+ of year \d+')
), parts AS (
    SELECT id, message_genre,
        regexp_extract(message_text, '^Page (.*?) of doc (.*?) discarded for error on .* \[number: (.*?), genre: (.*?), date: (.*?)\]$',
            ['p', 's', 'n', 'g', 'd'], 's') AS f
    FROM delivery_warning WHERE message_genre = 'DISCARD' AND status
), rejected AS (
    SELECT id, message_genre, TRY_CAST(f.p AS INTEGER) AS p, f.s AS s, TRY_CAST(f.n AS INTEGER) AS n, nullif(f.g, 'None') AS g,
        year(TRY_CAST(f.d AS DATE)) AS y
    FROM parts
)
SELECT id, message_genre FROM gap
WHERE EXISTS (SELECT 1 FROM stored WHERE document_number = n AND document_year = y)
UNION ALL
SELECT id, message_genre FROM rejected
WHERE EXISTS (SELECT 1 FROM stored WHERE document_number = n AND document_genre = g AND document_year = y)
   OR EXISTS (SELECT 1 FROM pages WHERE document_source = s AND page_number = p)
