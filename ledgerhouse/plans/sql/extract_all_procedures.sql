-- The outcome of every run.
SELECT run_id, table_name, status, row_count AS rows_fetched,
       if(status = 'written', row_count, 0) AS rows_written,
       last_value(if(status = 'written', run_id, NULL) IGNORE NULLS)
           OVER (PARTITION BY table_name ORDER BY started_at, run_id) AS latest_run_id
FROM ${judged_runs}
