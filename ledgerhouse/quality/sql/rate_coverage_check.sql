-- The state of both rates for each month and currency in use.
WITH rates AS (
    SELECT currency_id AS currency, rate_month,
           CASE WHEN count(*) > 1 THEN 'repeated' WHEN min(exchange_rate) > 0 THEN 'ok'
                ELSE 'unusable' END AS status
    FROM exchange_rates
    GROUP BY ALL
)
SELECT needed.*, coalesce(this.status, 'missing') AS current_status,
       coalesce(before.status, 'missing') AS prior_status,
       current_status = 'ok' AND prior_status = 'ok' AS passed
FROM (
    SELECT process_month, balance_currency_id, count(*) AS row_count,
           sum(amount_balance) AS amount_balance
    FROM ${ledger_rows}
    WHERE is_valid_month AND balance_currency_id IS NOT NULL
    GROUP BY ALL
) needed
LEFT JOIN rates this ON this.currency = balance_currency_id AND this.rate_month = process_month
LEFT JOIN rates before
    ON before.currency = balance_currency_id
    AND before.rate_month = process_month - if(process_month % 100 = 1, 89, 1)
