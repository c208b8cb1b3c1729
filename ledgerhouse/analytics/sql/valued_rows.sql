-- The reported ledger rows with their account code, rate and national amount.
WITH rate_pairs AS (
    SELECT this.currency_id AS balance_currency_id, this.rate_month AS process_month,
           MAP {'current': this.exchange_rate, 'prior': before.exchange_rate, 'none': 1.0} AS rates
    FROM exchange_rates this
    JOIN exchange_rates before
        ON before.currency_id = this.currency_id
        AND before.rate_month = this.rate_month - if(this.rate_month % 100 = 1, 89, 1)
),
-- The reported account codes, with the rate that each is converted at.
accounts AS (
    SELECT *,
           if(account_code IN (1706, 2125, 3410), 'prior',
              if(account_code IN (5201, 5207, 5209), 'none', 'current')) AS rate_basis
    FROM account_info
    WHERE account_code IN (
        1602, 1604, 1701, 1703, 1706, 1710, 2121, 2125, 3410, 5102, 5104, 5108,
        5111, 5201, 5207, 5209, 5301, 5310, 5311, 5312, 5402, 5404, 6102, 6104,
        6108, 6111, 6302, 6304, 6402, 6404, 6414, 6415, 6416, 6417
    )
)
SELECT *, rates[rate_basis]::DECIMAL(10, 4) AS rate_used,
       amount_balance::DECIMAL(34, 2) * rate_used AS amount_national
FROM ${ledger_rows}
JOIN accounts USING (account_id, account_version)
JOIN rate_pairs USING (balance_currency_id, process_month)
WHERE is_valid_month
  AND (process_month <= 202201
       OR account_code IN (2125, 3410, 5201, 5207, 5209)
       OR (account_code = 1706 AND transaction_type = 6))
