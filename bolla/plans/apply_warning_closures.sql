-- The warning table after closing those gap warnings.
WITH pages AS (
    SELECT document_source, page_number, regexp_replace(page_text, '\r?\n', chr(13) || chr(10), 'g') AS t
    FROM note_pages
), page_keys AS (
    SELECT DISTINCT
        TRY_CAST(replace(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 1), '.', '') AS INTEGER) AS n,
        year(TRY_CAST(try_strptime(regexp_extract(t, 'Num\. D\.D\.T\. ([\d\.]+)/([\pL\pN_]{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag', 3), '%d/%m/%Y') AS DATE)) AS y
    FROM pages
    WHERE regexp_matches(document_source, '^\d{4}_\d{2}_DDT_\d{4}_\d{4}(_P\d{3})*\.pdf$')
), gap_msg AS (
    SELECT id,
        TRY_CAST(CASE WHEN strpos(message_text, 'doc number ') > 0 AND strpos(message_text, ' of year ') >= strpos(message_text, 'doc number ') + 11 THEN substring(message_text, strpos(message_text, 'doc number ') + 11, strpos(message_text, ' of year ') - (strpos(message_text, 'doc number ') + 11)) END AS INTEGER) AS document_number,
        TRY_CAST(CASE WHEN strpos(message_text, ' of year ') > 0 THEN substring(message_text, strpos(message_text, ' of year ') + 9) END AS INTEGER) AS document_year
    FROM delivery_warning
    WHERE message_genre = 'GAP' AND status
), closed AS (
    SELECT g.id, g.document_number, g.document_year FROM gap_msg g
    WHERE EXISTS (SELECT 1 FROM page_keys k
                  WHERE k.n = g.document_number AND k.y = g.document_year AND k.n IS NOT NULL AND k.y IS NOT NULL)
)
SELECT w.id, w.message_genre, w.message_text, w.message_date,
    CASE WHEN w.id IN (SELECT id FROM closed) THEN false ELSE w.status END AS status
FROM delivery_warning w
