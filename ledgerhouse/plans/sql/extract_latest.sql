-- The latest copy of the contract list.
SELECT * EXCLUDE (row_id, run_id, table_name, partner_id)
FROM ${latest_contract_rows}
WHERE table_name = 'customer_data'
