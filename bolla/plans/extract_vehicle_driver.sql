-- Raw plate and optional driver line between the excise line and the plate caption.
WITH pages AS (
    SELECT document_source, page_number, string_split_regex(page_text, '\r?\n') AS l
    FROM note_pages
), blocks AS (
    SELECT *,
        list_filter(range(1, len(l) + 1), lambda i: l[i] = 'Peso soggetto accisa'
            AND regexp_full_match(l[i + 1], '[\pL\pN_]{7}')
            AND (starts_with(l[i + 2], 'Targa automezzo')
                OR regexp_full_match(l[i + 2], '[\pL\pN_ ]+') AND starts_with(l[i + 3], 'Targa automezzo')))[1] AS top
    FROM pages
)
SELECT document_source, page_number, upper(l[top + 1]) AS raw_vehicle,
    CASE WHEN starts_with(l[top + 3], 'Targa automezzo') AND regexp_full_match(l[top + 2], '[\pL\pN_ ]+') THEN upper(l[top + 2]) END AS raw_driver
FROM blocks
