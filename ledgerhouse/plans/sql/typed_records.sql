-- One row per result row, with a map v from column name to typed value as text.
SELECT row_id, run_id, table_name, v
FROM procedure_rows
JOIN procedure_runs USING (run_id)
LEFT JOIN (
    SELECT row_id, map_from_entries(list((column_name, value))) AS v
    FROM ${typed_cells}
    GROUP BY row_id
) USING (row_id)
