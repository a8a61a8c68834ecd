-- Failed field rules per page, in warning order.
WITH pages AS (
    SELECT document_source, page_number, page_text AS t, string_split_regex(page_text, '\r?\n') AS l
    FROM note_pages
), blocks AS (
    SELECT *,
        list_filter(range(1, len(l) + 1), lambda i: l[i] = 'Luogo di consegna'
            AND regexp_full_match(l[i + 1], '[\pL\pN_\t .&''/()-]+')
            AND l[i + 2] <> ''
            AND regexp_full_match(l[i + 3], '\d{0,5} ?[\pL\pN_\t ''.-]+ \(?[\pL\pN_]{2}\)?')
            AND l[i + 4] = 'Telefono')[1] AS main,
        list_filter(range(1, len(l) + 1), lambda i: starts_with(l[i], 'Luogo di partenza: ')
            AND l[i] <> 'Luogo di partenza: '
            AND regexp_full_match(l[i + 1], '[\pL\pN_\t .&''/-]+')
            AND regexp_full_match(l[i + 2], '\d{5} [\pL\pN_\t ''.-]+ \(?[\pL\pN_]{2}\)?'))[1] AS beside,
        list_filter(list_transform(range(1, len(l) + 1), lambda i: coalesce(
            nullif(CASE WHEN l[i] = 'Quantità Prezzo' THEN regexp_extract(l[i + 1] || CASE WHEN i + 1 < len(l) THEN chr(10) ELSE '' END, '^.+ (?:L|KG) ([\d.]+),000\s', 1) END, ''),
            regexp_extract(l[i] || CASE WHEN i < len(l) THEN chr(10) ELSE '' END, ' (?:L|KG) ([\d.]+),000\s', 1))),
            lambda digits: digits <> '')[1] AS digits,
        list_filter(range(1, len(l) + 1), lambda i: l[i] = 'Peso soggetto accisa'
            AND regexp_full_match(l[i + 1], '[\pL\pN_]{7}')
            AND (starts_with(l[i + 2], 'Targa automezzo')
                OR regexp_full_match(l[i + 2], '[\pL\pN_ ]+') AND starts_with(l[i + 3], 'Targa automezzo')))[1] AS plate
    FROM pages
), f AS (
    SELECT document_source, page_number,
        TRY_CAST(replace(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 1), '.', '') AS INTEGER) AS n,
        TRY_CAST(try_strptime(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 3), '%d/%m/%Y') AS DATE) AS d,
        coalesce(main, beside) IS NOT NULL AS has_city,
        TRY_CAST(replace(digits, '.', '') AS INTEGER) AS quantity,
        plate IS NOT NULL AS has_vehicle
    FROM blocks
), flags AS (
    SELECT document_source, page_number,
        [CASE WHEN n IS NULL OR d IS NULL THEN 'PATTERN_DOC_NUMBER' END,
         CASE WHEN NOT has_city THEN 'PATTERN_CITY' END,
         CASE WHEN quantity IS NULL THEN 'PATTERN_QUANTITY' END,
         CASE WHEN NOT has_vehicle THEN 'PATTERN_VEHICLE' END] AS codes
    FROM f
)
SELECT document_source, page_number,
    NULLIF(array_to_string(list_filter(codes, lambda x: x IS NOT NULL), ', '), '') AS errors,
    CAST(len(list_filter(codes, lambda x: x IS NOT NULL)) AS INTEGER) AS n_errors
FROM flags
