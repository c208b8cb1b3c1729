-- Each run's columns against the declared ones.
WITH runs AS (FROM ${judged_runs} WHERE len(names) > 0),
columns AS (
    SELECT run_id, unnest(names) AS name FROM runs
    UNION
    SELECT run_id, column_name
    FROM runs JOIN catalog_columns c ON c.table_name = 'latest_' || runs.table_name
)
SELECT run_id, name AS column_name,
       CASE WHEN len([other FOR other IN names IF other = name]) > 1 THEN 'duplicate'
            WHEN column_no IS NULL THEN 'extra'
            WHEN NOT list_contains(names, name) THEN 'missing'
            WHEN list_position(names, name) <> column_no THEN 'moved'
       END AS issue,
       list_position(names, name) AS actual_no, column_no AS expected_no, row_count AS affected_rows
FROM columns
JOIN runs USING (run_id)
LEFT JOIN catalog_columns c ON c.table_name = 'latest_' || runs.table_name AND c.column_name = name
WHERE issue IS NOT NULL
