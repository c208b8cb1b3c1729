-- One record per run, with its inputs.
WITH events AS (FROM ${log_events}),
firsts AS (SELECT DISTINCT ON (job_run_id) * FROM events ORDER BY logged_at, log_id),
starts AS (
    SELECT DISTINCT ON (job_run_id) * FROM events WHERE event = 'start' ORDER BY logged_at, log_id
),
finishes AS (
    SELECT DISTINCT ON (job_run_id) *
    FROM events
    WHERE event = 'finish'
    ORDER BY logged_at DESC, log_id DESC
)
SELECT job_run_id, firsts.job_name, firsts.table_name, firsts.logged_at AS first_seen_at,
       starts.logged_at AS started_at, starts.attempt, starts.workers, starts.inputs,
       finishes.logged_at AS finished_at, coalesce(finishes.status, 'unfinished') AS status,
       finishes.row_count, finishes.error AS error_text,
       if(finished_at >= started_at, (epoch_us(finished_at) - epoch_us(started_at)) // 1000, NULL)
           AS duration_ms
FROM firsts LEFT JOIN starts USING (job_run_id) LEFT JOIN finishes USING (job_run_id)
