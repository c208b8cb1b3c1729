-- Each month's valid lines from the last run that passed and has such lines.
WITH cleansed AS (
    SELECT run_id, line_id, process_month, account_id,
           nullif(trim(customer_id, ' '), '') AS customer_id, balance_currency_id, amount_balance,
           started_at,
           line_id IS NULL OR account_id IS NULL OR balance_currency_id IS NULL
               OR amount_balance IS NULL
               OR regexp_full_match(process_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') IS NOT TRUE
               AS is_bad
    FROM ${cast_to_catalog} JOIN ${good_runs} USING (run_id)
    QUALIFY line_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY run_id, line_id)
),
passed AS (
    FROM cleansed
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY 10 * sum(is_bad::INTEGER) OVER run <= count(*) OVER run
)
SELECT * EXCLUDE (started_at, is_bad)
FROM passed
WHERE NOT is_bad
QUALIFY rank() OVER (PARTITION BY process_month ORDER BY started_at DESC, run_id DESC) = 1
