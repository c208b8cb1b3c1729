-- Each line in its newest version.
SELECT DISTINCT ON (line_id)
       line_id, delivery_id, process_month, account_id, amount_tech, amount_balance
FROM (FROM transaction_reloads UNION ALL BY NAME FROM transaction_data)
ORDER BY delivery_id DESC NULLS LAST
