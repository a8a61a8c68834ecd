-- Live and archived copies of one document, and whether they agree.
SELECT d.id AS delivery_id, h.id AS history_id, d.document_number, d.document_genre,
    CAST(year(d.document_date) AS INTEGER) AS document_year,
    d.document_date IS NOT DISTINCT FROM h.document_date AND d.company_name IS NOT DISTINCT FROM h.company_name AND d.delivery_city IS NOT DISTINCT FROM h.delivery_city AND d.quantity IS NOT DISTINCT FROM h.quantity AND d.delivery_date IS NOT DISTINCT FROM h.delivery_date AND d.vehicle IS NOT DISTINCT FROM h.vehicle AND d.vehicle_driver IS NOT DISTINCT FROM h.vehicle_driver AND d.distance IS NOT DISTINCT FROM h.distance AS same_values
FROM delivery d JOIN delivery_history h
    ON d.document_number = h.document_number AND d.document_genre = h.document_genre
   AND year(d.document_date) = year(h.document_date)
