-- Fact totals over the stage as the good runs leave it.
WITH latest AS MATERIALIZED (FROM ${latest_contract_rows}),
staged_lists AS MATERIALIZED (
    FROM latest
    UNION ALL BY NAME
    FROM (
        SELECT 'customer_data' AS table_name, * FROM customer_data
        UNION ALL BY NAME
        SELECT 'special_customer_data' AS table_name, * FROM special_customer_data
        UNION ALL BY NAME
        SELECT 'partner_info' AS table_name, * FROM partner_info
    ) ANTI JOIN latest USING (table_name)
),
extracted_months AS MATERIALIZED (
    SELECT line.*
    FROM ${cast_to_catalog} line JOIN ${good_runs} USING (run_id)
    QUALIFY rank() OVER (PARTITION BY process_month ORDER BY started_at DESC, run_id DESC) = 1
),
staged_ledger AS MATERIALIZED (
    FROM transaction_data ANTI JOIN extracted_months USING (process_month)
    UNION ALL BY NAME
    FROM extracted_months
)
SELECT process_month, account_code, contract_type, count(*) AS fact_rows,
       sum(amount_tech) AS amount_tech, sum(amount_national) AS amount_national
FROM (
    WITH transaction_data AS (FROM staged_ledger),
         customer_data AS (
             SELECT * EXCLUDE (partner_id) FROM staged_lists WHERE table_name = 'customer_data'
         ),
         special_customer_data AS (
             SELECT * EXCLUDE (partner_id)
             FROM staged_lists
             WHERE table_name = 'special_customer_data'
         ),
         partner_info AS (
             SELECT * EXCLUDE (start_date, end_date)
             FROM staged_lists
             WHERE table_name = 'partner_info'
         )
    FROM ${fact_build}
)
GROUP BY ALL
