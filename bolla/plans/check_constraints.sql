-- Every broken table rule, one row per (table, id, rule).
SELECT table_name, id, rule FROM (
    SELECT 'delivery' AS table_name, id, 'not_null:id' AS rule FROM delivery WHERE id IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:document_number' AS rule FROM delivery WHERE document_number IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:document_genre' AS rule FROM delivery WHERE document_genre IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:document_date' AS rule FROM delivery WHERE document_date IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:company_name' AS rule FROM delivery WHERE company_name IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:delivery_city' AS rule FROM delivery WHERE delivery_city IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:quantity' AS rule FROM delivery WHERE quantity IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:delivery_date' AS rule FROM delivery WHERE delivery_date IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:vehicle' AS rule FROM delivery WHERE vehicle IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:document_source' AS rule FROM delivery WHERE document_source IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:page_number' AS rule FROM delivery WHERE page_number IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'not_null:recording_date' AS rule FROM delivery WHERE recording_date IS NULL
    UNION ALL SELECT 'delivery' AS table_name, id, 'positive:document_number' FROM delivery WHERE document_number <= 0
    UNION ALL SELECT 'delivery' AS table_name, id, 'positive:quantity' FROM delivery WHERE quantity <= 0
    UNION ALL SELECT 'delivery' AS table_name, id, 'positive:page_number' FROM delivery WHERE page_number <= 0
    UNION ALL SELECT 'delivery' AS table_name, id, 'nonnegative:distance' FROM delivery WHERE distance < 0
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:document_genre' FROM delivery WHERE length(document_genre) <> 2
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:vehicle' FROM delivery WHERE length(vehicle) <> 7
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:company_name' FROM delivery WHERE length(company_name) > 255
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:delivery_city' FROM delivery WHERE length(delivery_city) > 255
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:vehicle_driver' FROM delivery WHERE length(vehicle_driver) > 255
    UNION ALL SELECT 'delivery' AS table_name, id, 'length:document_source' FROM delivery WHERE length(document_source) > 255
    UNION ALL SELECT 'delivery' AS table_name, t.id, 'unique:number_genre_date' FROM delivery t JOIN (
        SELECT document_number, document_genre, document_date FROM delivery
        WHERE document_number IS NOT NULL AND document_genre IS NOT NULL AND document_date IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k
        ON k.document_number = t.document_number AND k.document_genre = t.document_genre AND k.document_date = t.document_date
    UNION ALL SELECT 'delivery' AS table_name, t.id, 'unique:source_page' FROM delivery t JOIN (
        SELECT document_source, page_number FROM delivery
        WHERE document_source IS NOT NULL AND page_number IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k
        ON k.document_source = t.document_source AND k.page_number = t.page_number
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:id' AS rule FROM delivery_history WHERE id IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:document_number' AS rule FROM delivery_history WHERE document_number IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:document_genre' AS rule FROM delivery_history WHERE document_genre IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:document_date' AS rule FROM delivery_history WHERE document_date IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:company_name' AS rule FROM delivery_history WHERE company_name IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:delivery_city' AS rule FROM delivery_history WHERE delivery_city IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:quantity' AS rule FROM delivery_history WHERE quantity IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:delivery_date' AS rule FROM delivery_history WHERE delivery_date IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:vehicle' AS rule FROM delivery_history WHERE vehicle IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:document_source' AS rule FROM delivery_history WHERE document_source IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:page_number' AS rule FROM delivery_history WHERE page_number IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'not_null:recording_date' AS rule FROM delivery_history WHERE recording_date IS NULL
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'positive:document_number' FROM delivery_history WHERE document_number <= 0
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'positive:quantity' FROM delivery_history WHERE quantity <= 0
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'positive:page_number' FROM delivery_history WHERE page_number <= 0
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'nonnegative:distance' FROM delivery_history WHERE distance < 0
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:document_genre' FROM delivery_history WHERE length(document_genre) <> 2
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:vehicle' FROM delivery_history WHERE length(vehicle) <> 7
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:company_name' FROM delivery_history WHERE length(company_name) > 255
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:delivery_city' FROM delivery_history WHERE length(delivery_city) > 255
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:vehicle_driver' FROM delivery_history WHERE length(vehicle_driver) > 255
    UNION ALL SELECT 'delivery_history' AS table_name, id, 'length:document_source' FROM delivery_history WHERE length(document_source) > 255
    UNION ALL SELECT 'delivery_history' AS table_name, t.id, 'unique:number_genre_date' FROM delivery_history t JOIN (
        SELECT document_number, document_genre, document_date FROM delivery_history
        WHERE document_number IS NOT NULL AND document_genre IS NOT NULL AND document_date IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k
        ON k.document_number = t.document_number AND k.document_genre = t.document_genre AND k.document_date = t.document_date
    UNION ALL SELECT 'delivery_history' AS table_name, t.id, 'unique:source_page' FROM delivery_history t JOIN (
        SELECT document_source, page_number FROM delivery_history
        WHERE document_source IS NOT NULL AND page_number IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k
        ON k.document_source = t.document_source AND k.page_number = t.page_number
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:id' FROM delivery_discard WHERE id IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:id_warning_message' FROM delivery_discard WHERE id_warning_message IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:document_source' FROM delivery_discard WHERE document_source IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:page_number' FROM delivery_discard WHERE page_number IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:recording_date' FROM delivery_discard WHERE recording_date IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'not_null:status' FROM delivery_discard WHERE status IS NULL
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'positive:quantity' FROM delivery_discard WHERE quantity <= 0
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'positive:page_number' FROM delivery_discard WHERE page_number <= 0
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'nonnegative:distance' FROM delivery_discard WHERE distance < 0
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:document_genre' FROM delivery_discard WHERE length(document_genre) <> 2
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:vehicle' FROM delivery_discard WHERE length(vehicle) <> 7
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:company_name' FROM delivery_discard WHERE length(company_name) > 255
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:delivery_city' FROM delivery_discard WHERE length(delivery_city) > 255
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:vehicle_driver' FROM delivery_discard WHERE length(vehicle_driver) > 255
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'length:document_source' FROM delivery_discard WHERE length(document_source) > 255
    UNION ALL SELECT 'delivery_discard' AS table_name, t.id, 'unique:source_page' FROM delivery_discard t JOIN (
        SELECT document_source, page_number FROM delivery_discard
        WHERE document_source IS NOT NULL AND page_number IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k
        ON k.document_source = t.document_source AND k.page_number = t.page_number
    UNION ALL SELECT 'delivery_discard' AS table_name, id, 'foreign_key:id_warning_message' FROM delivery_discard d
        WHERE id_warning_message IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM delivery_warning w WHERE w.id = d.id_warning_message)
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'not_null:id' FROM delivery_warning WHERE id IS NULL
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'not_null:message_genre' FROM delivery_warning WHERE message_genre IS NULL
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'not_null:message_text' FROM delivery_warning WHERE message_text IS NULL
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'not_null:message_date' FROM delivery_warning WHERE message_date IS NULL
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'not_null:status' FROM delivery_warning WHERE status IS NULL
    UNION ALL SELECT 'delivery_warning' AS table_name, id, 'length:message_text' FROM delivery_warning WHERE length(message_text) > 512
) r(table_name, id, rule)
