-- Document number, genre and date read from the header line.
WITH pages AS (
    SELECT document_source, page_number, regexp_replace(page_text, '\r?\n', chr(13) || chr(10), 'g') AS t
    FROM note_pages
), header AS (
    SELECT document_source, page_number,
        TRY_CAST(replace(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 1), '.', '') AS INTEGER) AS n,
        upper(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 2)) AS g,
        TRY_CAST(try_strptime(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 3), '%d/%m/%Y') AS DATE) AS d
    FROM pages
)
SELECT document_source, page_number,
    CASE WHEN n IS NOT NULL AND d IS NOT NULL THEN n END AS document_number,
    CASE WHEN n IS NOT NULL AND d IS NOT NULL THEN g END AS document_genre,
    CASE WHEN n IS NOT NULL AND d IS NOT NULL THEN d END AS document_date
FROM header
