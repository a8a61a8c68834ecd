-- Status of every edited warning after its last edit, and the quarantined pages that change with it.
WITH last AS (
    SELECT id_warning_message, arg_max(status, (edited_at, id)) AS status
    FROM warning_edits
    GROUP BY id_warning_message
)
SELECT w.id, w.message_genre, last.status, last.status IS DISTINCT FROM w.status AS changed,
    (SELECT count(*) FROM delivery_discard d
     WHERE w.message_genre = 'DISCARD' AND d.id_warning_message = w.id AND d.status IS DISTINCT FROM last.status) AS discards_changed
FROM delivery_warning w JOIN last ON last.id_warning_message = w.id
