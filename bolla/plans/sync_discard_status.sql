-- Each discard's status follows its warning's status.
SELECT d.id, d.id_warning_message,
    coalesce(w.status, d.status) AS status,
    coalesce(w.status, d.status) IS DISTINCT FROM d.status AS changed
FROM delivery_discard d LEFT JOIN delivery_warning w ON w.id = d.id_warning_message
