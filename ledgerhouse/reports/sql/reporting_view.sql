-- The fact by month, contract type and risk grade.
SELECT process_month, contract_type, risk_grade, count(*) AS fact_rows,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT transaction_customer_id) AS customer_count,
       sum(amount_national) AS amount_national
FROM ${fact_build} LEFT JOIN product_info USING (product_id)
GROUP BY ALL
