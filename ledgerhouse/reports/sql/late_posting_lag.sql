-- Lines per month and delay.
SELECT *,
       sum(line_count) OVER (PARTITION BY process_month ORDER BY lag_months)
           / sum(line_count) OVER (PARTITION BY process_month) AS complete_share
FROM (
    SELECT process_month,
           date_diff('month', try_strptime(process_month::VARCHAR, '%Y%m'), posted_at)::INTEGER
               AS lag_months,
           count(*) AS line_count, max(posted_at) AS last_posted_at
    FROM ${ledger_lines}
    WHERE is_valid_month
    GROUP BY ALL
)
