-- The longest path into each table that no cycle reaches.
WITH RECURSIVE reads AS (FROM ${table_reads}),
impact AS (FROM ${lineage_impact}),
blocked AS (
    SELECT DISTINCT downstream_table AS table_name
    FROM impact
    WHERE upstream_table IN (
        SELECT reader
        FROM reads JOIN impact ON upstream_table = reader AND downstream_table = source
    )
),
tables AS (
    SELECT table_name FROM ${log_events} WHERE event = 'start' UNION SELECT source FROM reads
),
walks AS (
    SELECT table_name, 0 AS steps FROM tables ANTI JOIN blocked USING (table_name)
    UNION
    SELECT reader, steps + 1
    FROM walks JOIN reads ON source = table_name
    WHERE reader NOT IN (FROM blocked)
)
SELECT table_name, max(steps) AS wave, wave IS NULL AS is_blocked,
       (SELECT count(*) FROM reads WHERE reader = tables.table_name) AS input_count
FROM tables LEFT JOIN walks USING (table_name)
GROUP BY table_name
