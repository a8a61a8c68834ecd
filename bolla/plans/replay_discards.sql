-- Resubmitted pages paired with the open discard they replay.
WITH replays AS (
    SELECT document_source, page_number,
        regexp_extract(document_source, '^(\d{4}_\d{2}_DDT_\d{4}_\d{4})_P(\d{3})(_P\d{3})*\.pdf$', 1) || '.pdf' AS origin_source,
        CAST(regexp_extract(document_source, '^(\d{4}_\d{2}_DDT_\d{4}_\d{4})_P(\d{3})(_P\d{3})*\.pdf$', 2) AS INTEGER) AS origin_page
    FROM note_pages
    WHERE regexp_matches(document_source, '^(\d{4}_\d{2}_DDT_\d{4}_\d{4})_P(\d{3})(_P\d{3})*\.pdf$')
)
SELECT r.document_source, r.page_number, d.id AS discard_id,
    d.document_number IS NOT NULL AND d.document_genre IS NOT NULL AND d.document_date IS NOT NULL AND d.company_name IS NOT NULL AND d.delivery_city IS NOT NULL AND d.quantity IS NOT NULL AND d.delivery_date IS NOT NULL AND d.vehicle IS NOT NULL AND d.vehicle_driver IS NOT NULL AND d.distance IS NOT NULL AS complete
FROM replays r JOIN delivery_discard d
    ON d.status AND d.document_source = r.origin_source AND d.page_number = r.origin_page
