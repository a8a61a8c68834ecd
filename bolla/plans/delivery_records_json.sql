-- Each stored delivery as a JSON record, nulls kept, time to the second.
SELECT id, to_json({
    'id': id, 'document_number': document_number, 'document_genre': document_genre,
    'document_date': strftime(document_date, '%Y-%m-%d'), 'company_name': company_name,
    'delivery_city': delivery_city, 'quantity': quantity,
    'delivery_date': strftime(delivery_date, '%Y-%m-%d'), 'vehicle': vehicle,
    'vehicle_driver': vehicle_driver, 'distance': distance, 'document_source': document_source,
    'page_number': page_number, 'recording_date': strftime(recording_date, '%Y-%m-%d %H:%M:%S')
}) AS record
FROM delivery
