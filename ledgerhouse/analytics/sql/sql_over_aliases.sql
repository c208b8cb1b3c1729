-- Totals per account code and currency, in one step.
SELECT account_code, currency_id, count(DISTINCT [process_month]) AS month_count,
       count(*) AS row_count, sum(amount_tech) AS amount_tech
FROM transaction_data JOIN account_info USING (account_id, account_version)
GROUP BY ALL
