-- The rows with a valid month of the ledger (without a delivery) and of all deliveries.
SELECT *
FROM (FROM transaction_reloads UNION ALL BY NAME FROM transaction_data)
WHERE regexp_full_match(process_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])')
