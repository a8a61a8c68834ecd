-- Consignee company and city: the block headed by the consignee line, else the one beside the departure place.
WITH pages AS (
    SELECT document_source, page_number, string_split_regex(page_text, '\r?\n') AS l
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
            AND regexp_full_match(l[i + 2], '\d{5} [\pL\pN_\t ''.-]+ \(?[\pL\pN_]{2}\)?'))[1] AS beside
    FROM pages
)
SELECT document_source, page_number,
    regexp_replace(upper(coalesce(l[main + 1], l[beside + 1])), '^\s+|\s+$', '', 'g') AS company_name,
    regexp_replace(upper(CASE
        WHEN main IS NOT NULL THEN regexp_extract(l[main + 3], '^\d{0,5} ?([\pL\pN_\t ''.-]+) \(?[\pL\pN_]{2}\)?$', 1)
        WHEN beside IS NOT NULL THEN regexp_extract(l[beside + 2], '^\d{5} ([\pL\pN_\t ''.-]+) \(?[\pL\pN_]{2}\)?$', 1)
    END), '^\s+|\s+$', '', 'g') AS delivery_city
FROM blocks
