-- Rows per run and destination.
SELECT run_id,
       CASE WHEN lost IS NULL THEN 'discarded' WHEN lost > 0 THEN 'quarantine' ELSE 'raw' END
           AS destination,
       table_name, count(*) AS row_count, coalesce(sum(lost), 0)::BIGINT AS failed_cells
FROM procedure_rows
LEFT JOIN procedure_runs USING (run_id)
LEFT JOIN (
    SELECT row_id, count(cell) - count(value) AS lost
    FROM ${typed_cells}
    WHERE status = 'written'
    GROUP BY row_id
) USING (row_id)
GROUP BY ALL
