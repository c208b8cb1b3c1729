-- The fact with each month taken from the last delivery that yields fact rows for it.
WITH winners AS MATERIALIZED (
    WITH transaction_data AS (FROM transaction_reloads)
    SELECT process_month, max(delivery_id) AS delivery_id FROM ${valued_rows} GROUP BY ALL
),
final_ledger AS MATERIALIZED (
    FROM transaction_data ANTI JOIN winners USING (process_month)
    UNION ALL BY NAME
    FROM transaction_reloads SEMI JOIN winners USING (process_month, delivery_id)
)
SELECT * REPLACE (
    customer_type::INTEGER AS customer_type, company_version::INTEGER AS company_version,
    branch_version::INTEGER AS branch_version, contract_year::INTEGER AS contract_year,
    product_year::INTEGER AS product_year
)
FROM (WITH transaction_data AS (FROM final_ledger) FROM ${fact_build})
