-- The last good run of each table and second.
SELECT table_name, date_trunc('second', started_at) AS snapshot_at, row_count,
       array_to_string(column_names, ',') AS column_list, null_cells
FROM ${good_runs}
JOIN (SELECT run_id, count(*) - count(value) AS null_cells FROM ${typed_cells} GROUP BY run_id)
    USING (run_id)
QUALIFY row_number() OVER (
    PARTITION BY table_name, snapshot_at ORDER BY started_at DESC, run_id DESC
) = 1
