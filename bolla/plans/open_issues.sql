-- Every open warning with its document, file and quarantine row.
WITH first_discard AS (
    SELECT id_warning_message AS wid, min(id) AS discard_id FROM delivery_discard GROUP BY id_warning_message
), w AS (
    SELECT * FROM delivery_warning WHERE status
)
SELECT w.id, w.message_genre, w.message_date,
    CASE WHEN message_genre = 'GAP' THEN TRY_CAST(CASE WHEN strpos(message_text, 'doc number ') > 0 AND strpos(message_text, ' of year ') >= strpos(message_text, 'doc number ') + 11 THEN substring(message_text, strpos(message_text, 'doc number ') + 11, strpos(message_text, ' of year ') - (strpos(message_text, 'doc number ') + 11)) END AS INTEGER)
         WHEN message_genre = 'DISCARD' THEN TRY_CAST(NULLIF(CASE WHEN strpos(message_text, '[number: ') > 0 AND strpos(message_text, ', genre: ') >= strpos(message_text, '[number: ') + 9 THEN substring(message_text, strpos(message_text, '[number: ') + 9, strpos(message_text, ', genre: ') - (strpos(message_text, '[number: ') + 9)) END, 'None') AS INTEGER)
    END AS document_number,
    CASE WHEN message_genre = 'GAP' THEN TRY_CAST(CASE WHEN strpos(message_text, ' of year ') > 0 THEN substring(message_text, strpos(message_text, ' of year ') + 9) END AS INTEGER)
         WHEN message_genre = 'DISCARD' THEN CAST(year(TRY_CAST(NULLIF(CASE WHEN strpos(message_text, ', date: ') > 0 AND strpos(message_text, ']') >= strpos(message_text, ', date: ') + 8 THEN substring(message_text, strpos(message_text, ', date: ') + 8, strpos(message_text, ']') - (strpos(message_text, ', date: ') + 8)) END, 'None') AS DATE)) AS INTEGER)
    END AS document_year,
    CASE WHEN message_genre = 'DISCARD' THEN CASE WHEN strpos(message_text, 'of doc ') > 0 AND strpos(message_text, ' discarded') >= strpos(message_text, 'of doc ') + 7 THEN substring(message_text, strpos(message_text, 'of doc ') + 7, strpos(message_text, ' discarded') - (strpos(message_text, 'of doc ') + 7)) END
         WHEN message_genre = 'WARNING' AND regexp_matches(message_text, '^Had similarity crash for \S+ .* on page (.*) of doc (.*)$') THEN regexp_extract(message_text, '^Had similarity crash for \S+ .* on page (.*) of doc (.*)$', 2)
    END AS document_source,
    CASE WHEN message_genre = 'DISCARD' THEN TRY_CAST(CASE WHEN strpos(message_text, 'Page ') > 0 AND strpos(message_text, ' of doc ') >= strpos(message_text, 'Page ') + 5 THEN substring(message_text, strpos(message_text, 'Page ') + 5, strpos(message_text, ' of doc ') - (strpos(message_text, 'Page ') + 5)) END AS INTEGER)
         WHEN message_genre = 'WARNING' AND regexp_matches(message_text, '^Had similarity crash for \S+ .* on page (.*) of doc (.*)$') THEN TRY_CAST(regexp_extract(message_text, '^Had similarity crash for \S+ .* on page (.*) of doc (.*)$', 1) AS INTEGER)
    END AS page_number,
    f.discard_id
FROM w LEFT JOIN first_discard f ON f.wid = w.id
