-- Delivered quantity: the first whole amount on the page, below the goods heading the last one of its line.
WITH pages AS (
    SELECT document_source, page_number, string_split_regex(page_text, '\r?\n') AS l
    FROM note_pages
)
SELECT document_source, page_number,
    TRY_CAST(replace(
        list_filter(list_transform(range(1, len(l) + 1), lambda i: coalesce(
            nullif(CASE WHEN l[i] = 'Quantità Prezzo' THEN regexp_extract(l[i + 1] || CASE WHEN i + 1 < len(l) THEN chr(10) ELSE '' END, '^.+ (?:L|KG) ([\d.]+),000\s', 1) END, ''),
            regexp_extract(l[i] || CASE WHEN i < len(l) THEN chr(10) ELSE '' END, ' (?:L|KG) ([\d.]+),000\s', 1))),
            lambda digits: digits <> '')[1], '.', '') AS INTEGER) AS quantity
FROM pages
