-- Roster members of the main configuration, in list order.
SELECT CAST(i - 1 AS INTEGER) AS position, members[i].vehicle AS vehicle, members[i].driver AS driver
FROM (
    SELECT members, unnest(generate_series(1, len(members))) AS i
    FROM depot_config
    WHERE config_name = 'main'
)
