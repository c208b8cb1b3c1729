-- Daily cost, with the workers in use taken from all runs that overlap each start.
WITH runs AS (
    SELECT *, workers * greatest(duration_ms, 60000) AS billed
    FROM ${job_runs}
    WHERE duration_ms > 0 AND workers > 0
)
SELECT job_name, started_at::DATE AS run_date, count(*) AS run_count,
       sum(billed)::BIGINT AS billed_worker_ms,
       sum(if(status = 'failed', billed, 0))::BIGINT AS failed_worker_ms,
       max((SELECT sum(other.workers)
            FROM runs other
            WHERE other.job_name = run.job_name
              AND other.started_at <= run.started_at AND run.started_at < other.finished_at
       ))::BIGINT AS peak_workers
FROM runs run
GROUP BY job_name, run_date
