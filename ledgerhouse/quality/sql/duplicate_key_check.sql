-- The complete keys that occur more than once.
SELECT table_name, array_to_string(key, '|') AS key_text, count(*) AS row_count,
       count(DISTINCT content) AS variant_count
FROM (
    SELECT 'transaction_data' AS table_name, to_json(t)::VARCHAR AS content, [line_id] AS key
    FROM transaction_data t
    UNION ALL
    SELECT 'account_info', to_json(t), [account_id, account_version] FROM account_info t
    UNION ALL
    SELECT 'exchange_rates', to_json(t), [rate_month, currency_id] FROM exchange_rates t
    UNION ALL
    SELECT name, to_json(t),
           [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
    FROM (
        SELECT 'customer_data' AS name, * FROM customer_data
        UNION ALL BY NAME
        SELECT 'special_customer_data' AS name, * FROM special_customer_data
        UNION ALL BY NAME
        SELECT 'partner_info' AS name, * FROM partner_info
    ) t
)
WHERE list_count(key) = len(key)
GROUP BY table_name, key
HAVING count(*) > 1
