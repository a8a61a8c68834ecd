-- Open GAP warnings parsed into number and year.
WITH gap_msg AS (
    SELECT id,
        TRY_CAST(CASE WHEN strpos(message_text, 'doc number ') > 0 AND strpos(message_text, ' of year ') >= strpos(message_text, 'doc number ') + 11 THEN substring(message_text, strpos(message_text, 'doc number ') + 11, strpos(message_text, ' of year ') - (strpos(message_text, 'doc number ') + 11)) END AS INTEGER) AS document_number,
        TRY_CAST(CASE WHEN strpos(message_text, ' of year ') > 0 THEN substring(message_text, strpos(message_text, ' of year ') + 9) END AS INTEGER) AS document_year
    FROM delivery_warning
    WHERE message_genre = 'GAP' AND status
)
SELECT id, document_number, document_year FROM gap_msg
