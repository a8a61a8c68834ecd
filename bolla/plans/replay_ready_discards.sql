-- Completed open discards and whether they would pass the delivery rules.
SELECT id, document_source, page_number,
    document_number > 0 AND quantity > 0 AND distance >= 0 AND length(document_genre) = 2
    AND length(vehicle) = 7 AND length(company_name) <= 255 AND length(delivery_city) <= 255 AS valid
FROM delivery_discard
WHERE status AND document_number IS NOT NULL AND document_genre IS NOT NULL AND document_date IS NOT NULL AND company_name IS NOT NULL AND delivery_city IS NOT NULL AND quantity IS NOT NULL AND delivery_date IS NOT NULL AND vehicle IS NOT NULL AND vehicle_driver IS NOT NULL AND distance IS NOT NULL AND id_warning_message IS NOT NULL
