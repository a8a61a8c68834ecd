-- Everything that the file recorded last, and the pages resubmitted from it, have left in the stored tables.
WITH names AS (
    SELECT *, regexp_replace(document_source, '(_P\d{3})+\.pdf$', '.pdf') AS original FROM delivery
    WHERE regexp_full_match(document_source, '\d{4}_\d{2}_DDT_\d{4}_\d{4}(_P\d{3})*\.pdf')
), wanted AS (
    SELECT original FROM names ORDER BY recording_date DESC, original DESC LIMIT 1
), rows AS (
    SELECT 'delivery' AS table_name, id, document_source AS s FROM delivery
    UNION ALL SELECT 'delivery_history', id, document_source FROM delivery_history
    UNION ALL SELECT 'delivery_discard', id, document_source FROM delivery_discard
    UNION ALL SELECT 'delivery_warning', id, regexp_extract(message_text, ' of doc (.*?) discarded', 1) FROM delivery_warning WHERE message_genre = 'DISCARD'
    UNION ALL SELECT 'delivery_warning', id, regexp_extract(message_text, ' of doc (.*)$', 1) FROM delivery_warning WHERE message_genre = 'WARNING'
)
SELECT table_name, id FROM rows, wanted
WHERE s = original OR (starts_with(s, regexp_replace(original, '\.pdf$', '')) AND regexp_replace(s, '(_P\d{3})+\.pdf$', '.pdf') = original)
