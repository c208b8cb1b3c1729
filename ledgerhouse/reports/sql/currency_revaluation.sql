-- Opening balances, summed anew for every month, at the change of the rate.
WITH totals AS (
    SELECT company_id, balance_currency_id, process_month AS booked, sum(amount_balance) AS amount
    FROM ${ledger_lines}
    WHERE is_valid_month AND company_id IS NOT NULL AND balance_currency_id IS NOT NULL
    GROUP BY ALL
),
balances AS (
    SELECT company_id, balance_currency_id, month::INTEGER AS process_month,
           coalesce(sum(amount) FILTER (booked < month), 0) AS opening_balance
    FROM (
        SELECT *, unnest(generate_series(booked, (SELECT max(booked) FROM totals))) AS month
        FROM totals
    )
    WHERE month % 100 BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT balances.*, this.rate AS current_rate, before.rate AS prior_rate,
       opening_balance * (this.rate - before.rate) AS revaluation
FROM balances
LEFT JOIN ${usable_rates} this
    ON this.currency = balance_currency_id AND this.rate_month = process_month
LEFT JOIN ${usable_rates} before
    ON before.currency = balance_currency_id
    AND before.rate_month = process_month - if(process_month % 100 = 1, 89, 1)
