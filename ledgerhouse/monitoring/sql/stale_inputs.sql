-- Every read against all earlier successes of its input.
WITH runs AS (FROM ${job_runs}),
successes AS (FROM runs WHERE status = 'succeeded')
SELECT reader.job_run_id, input_table, reader.table_name,
       last(refresh.job_run_id ORDER BY refresh.finished_at, refresh.job_run_id) AS input_run_id,
       max(refresh.finished_at) AS input_finished_at
FROM (SELECT *, unnest(list_distinct(inputs)) AS input_table FROM successes) reader
LEFT JOIN successes refresh
    ON refresh.table_name = input_table AND refresh.finished_at <= reader.started_at
WHERE input_table IN (SELECT table_name FROM runs)
GROUP BY reader.job_run_id, input_table, reader.table_name, reader.started_at
HAVING coalesce(input_finished_at < reader.started_at - INTERVAL 24 HOUR, true)
