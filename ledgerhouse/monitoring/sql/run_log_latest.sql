-- The latest run of every table.
SELECT table_name, job_run_id, status, row_count, error_text, count(*) OVER runs AS run_count,
       max(if(status = 'succeeded', finished_at, NULL)) OVER runs AS last_success_at,
       coalesce(last_success_at < (SELECT max(logged_at) FROM job_log) - INTERVAL 48 HOUR, true)
           AS is_stale
FROM ${job_runs}
WINDOW runs AS (PARTITION BY table_name)
QUALIFY row_number() OVER (runs ORDER BY first_seen_at DESC, job_run_id DESC) = 1
