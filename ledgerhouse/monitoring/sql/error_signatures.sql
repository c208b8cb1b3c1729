-- Failures by masked error text.
SELECT job_name, trim(regexp_replace(masked, ' +', ' ', 'g'), ' ') AS signature,
       count(*) AS failed_runs, count(DISTINCT table_name) AS table_count,
       min(finished_at) AS first_failed_at, max(finished_at) AS last_failed_at,
       min(job_run_id) AS example_run_id
FROM (
    SELECT *, regexp_replace(coalesce(error_text, ''), '''[^'']*''', '<name>', 'g') AS unnamed,
           regexp_replace(unnamed, '[0-9]+', '<n>', 'g') AS masked
    FROM ${job_runs}
    WHERE status = 'failed'
)
GROUP BY ALL
