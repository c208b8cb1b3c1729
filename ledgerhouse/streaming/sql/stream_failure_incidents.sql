-- Incidents from one pass over each job's failures in time order.
WITH failures AS (
    SELECT job_name, table_name, logged_at,
           coalesce(logged_at > lag(logged_at) OVER (PARTITION BY job_name ORDER BY logged_at)
                        + INTERVAL 30 MINUTE, true) AS opens
    FROM ${log_events}
    WHERE event = 'finish' AND status = 'failed'
)
SELECT job_name, min(logged_at) AS opened_at, max(logged_at) AS last_failed_at,
       count(*) AS failure_count, count(DISTINCT table_name) AS table_count
FROM (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY job_name ORDER BY logged_at) AS incident
    FROM failures
)
GROUP BY job_name, incident
