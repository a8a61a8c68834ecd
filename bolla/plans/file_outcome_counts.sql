-- Per source file: stored, quarantined and still-open pages.
WITH rows_ AS (
    SELECT document_source, 1 AS s, 0 AS d, 0 AS o FROM delivery
    UNION ALL
    SELECT document_source, 0, 1, CASE WHEN status THEN 1 ELSE 0 END FROM delivery_discard
)
SELECT document_source, CAST(sum(s) AS BIGINT) AS stored, CAST(sum(d) AS BIGINT) AS discarded,
    CAST(sum(o) AS BIGINT) AS open_discards
FROM rows_ GROUP BY document_source
