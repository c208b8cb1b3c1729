-- The state of every run at the end of the log.
SELECT *,
       CASE WHEN started_at IS NULL THEN 'no_start'
            WHEN finished_at > started_at + INTERVAL 10 MINUTE THEN 'overran'
            WHEN finished_at IS NOT NULL THEN 'on_time'
            WHEN started_at < (SELECT max(logged_at) FROM job_log) - INTERVAL 10 MINUTE THEN 'lost'
            ELSE 'running'
       END AS run_state
FROM (
    SELECT job_run_id, min(logged_at) FILTER (event = 'start') AS started_at,
           max(logged_at) FILTER (event = 'finish') AS finished_at
    FROM ${log_events}
    WHERE event IN ('start', 'finish')
    GROUP BY job_run_id
)
