-- The fate of every ledger row, judged row by row.
WITH accounts AS (
    SELECT account_id, account_version, list(account_code) AS codes FROM account_info GROUP BY ALL
),
rates AS (
    SELECT currency_id AS balance_currency_id, list(rate_month) AS months
    FROM exchange_rates
    GROUP BY ALL
)
SELECT process_month, balance_currency_id,
       CASE WHEN NOT is_valid_month THEN 'invalid_month'
            WHEN codes IS NULL THEN 'no_account'
            -- The reported account codes.
            WHEN NOT list_has_any(codes, [
                1602, 1604, 1701, 1703, 1706, 1710, 2121, 2125, 3410, 5102, 5104, 5108,
                5111, 5201, 5207, 5209, 5301, 5310, 5311, 5312, 5402, 5404, 6102, 6104,
                6108, 6111, 6302, 6304, 6402, 6404, 6414, 6415, 6416, 6417
            ]) THEN 'not_reported'
            WHEN process_month > 202201 AND NOT list_has_any(codes, [2125, 3410, 5201, 5207, 5209])
                AND (list_contains(codes, 1706) AND transaction_type = 6) IS NOT TRUE
                THEN 'after_cutoff'
            WHEN list_contains(months, process_month) IS NOT TRUE THEN 'no_rate'
            WHEN NOT list_contains(months, process_month - if(process_month % 100 = 1, 89, 1))
                THEN 'no_prior_rate'
            ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count, sum(amount_balance) AS amount_balance
FROM ${ledger_rows}
LEFT JOIN accounts USING (account_id, account_version)
LEFT JOIN rates USING (balance_currency_id)
GROUP BY ALL
