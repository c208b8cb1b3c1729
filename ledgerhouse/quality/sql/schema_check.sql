-- Stored columns against declared ones.
WITH described AS (
    SELECT 'transaction_data' AS table_name, * FROM (DESCRIBE transaction_data)
    UNION ALL
    SELECT 'account_info', * FROM (DESCRIBE account_info)
    UNION ALL
    SELECT 'exchange_rates', * FROM (DESCRIBE exchange_rates)
    UNION ALL
    SELECT 'customer_data', * FROM (DESCRIBE customer_data)
    UNION ALL
    SELECT 'special_customer_data', * FROM (DESCRIBE special_customer_data)
    UNION ALL
    SELECT 'partner_info', * FROM (DESCRIBE partner_info)
    UNION ALL
    SELECT 'product_info', * FROM (DESCRIBE product_info)
),
stored AS (
    SELECT table_name, lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                            WHEN 'INTEGER' THEN 'int' WHEN 'BLOB' THEN 'binary'
                            ELSE lower(column_type)
           END AS actual_type
    FROM described
)
SELECT table_name, column_name, data_type AS expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing'
            WHEN data_type IS NULL THEN 'extra'
            WHEN data_type = actual_type THEN 'ok'
            ELSE 'type_changed'
       END AS finding
FROM stored
FULL JOIN (FROM catalog_columns SEMI JOIN stored USING (table_name)) USING (table_name, column_name)
