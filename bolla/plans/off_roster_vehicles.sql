-- Plates of stored rows that are not on the roster.
WITH plates AS (
    SELECT DISTINCT m.vehicle AS vehicle FROM (SELECT unnest(members) AS m FROM depot_config WHERE config_name = 'main') WHERE m.vehicle IS NOT NULL
), used AS (
    SELECT vehicle, document_date FROM delivery
    UNION ALL SELECT vehicle, document_date FROM delivery_history
)
SELECT vehicle, count(*) AS "rows", min(document_date) AS first_date, max(document_date) AS last_date
FROM used
WHERE vehicle IS NOT NULL AND vehicle NOT IN (SELECT vehicle FROM plates)
GROUP BY vehicle
