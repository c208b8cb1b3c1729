-- The lines behind the fact.
SELECT line_id, process_month, account_code, balance_currency_id, amount_balance, rate_basis,
       rate_used, amount_national::DECIMAL(38, 6) AS amount_national
FROM ${valued_rows}
