-- The converted lines summed at the fact's grain.
SELECT account_code, transaction_type, payment_method, is_capital, transaction_id, policy_number,
       process_month, transaction_nature, customer_type, process_number,
       booked_on[1] AS company_id, booked_on[2]::SMALLINT AS company_version,
       booked_on[3] AS branch_id, booked_on[4]::SMALLINT AS branch_version,
       booked_on[5] AS contract_number, booked_on[6]::SMALLINT AS contract_year,
       country_id, trim(customer_id, ' ') AS transaction_customer_id,
       product_id, product_number, product_year, category_id, subcategory_id, currency_id,
       claim_number, partner_id,
       sum(amount_tech) AS amount_tech, sum(amount_national) AS amount_national
FROM ${valued_rows}
GROUP BY ALL
