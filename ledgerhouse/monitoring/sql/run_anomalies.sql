-- Runs against the list of their table's earlier successes.
WITH histories AS (
    SELECT *,
           list_reverse(list(row_count) FILTER (status = 'succeeded' AND row_count NOTNULL) OVER (
               PARTITION BY table_name ORDER BY first_seen_at, job_run_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ))[:7] AS history
    FROM ${job_runs}
),
baselines AS (
    SELECT *, if(len(history) >= 5, list_avg(history), NULL) AS history_mean,
           if(len(history) >= 5, list_stddev_samp(history), NULL) AS history_stddev
    FROM histories
)
SELECT job_run_id, table_name,
       CASE WHEN status IN ('failed', 'unfinished') THEN status
            WHEN row_count < history_mean - 3 * history_stddev THEN 'rows_low'
            WHEN row_count > history_mean + 3 * history_stddev THEN 'rows_high'
       END AS reason,
       row_count, history_mean, history_stddev
FROM baselines
WHERE reason IS NOT NULL
