-- The totals of all converted lines at once.
SELECT process_month, account_code, count(*) AS row_count, sum(amount_national) AS amount_national,
       max(posted_at) AS last_posted_at
FROM ${valued_rows}
GROUP BY ALL
