-- Stretches of failed runs, as islands in each table's sequence.
WITH runs AS (
    SELECT *, row_number() OVER in_order AS place, lead(finished_at) OVER in_order AS next_finish,
           lead(attempt) OVER in_order AS next_attempt,
           row_number() OVER (PARTITION BY table_name, status ORDER BY first_seen_at, job_run_id)
               AS place_in_status
    FROM ${job_runs}
    WHERE status <> 'unfinished'
    WINDOW in_order AS (PARTITION BY table_name ORDER BY first_seen_at, job_run_id)
)
SELECT first(job_run_id ORDER BY place) AS first_run_id, table_name,
       first(finished_at ORDER BY place) AS failing_since, count(*) AS failed_runs,
       max(attempt) AS max_attempt, last(next_finish ORDER BY place) AS recovered_at,
       coalesce(last(next_attempt ORDER BY place) > 1, false) AS recovered_by_retry
FROM runs
WHERE status = 'failed'
GROUP BY table_name, place - place_in_status
