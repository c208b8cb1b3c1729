-- The widths of every text column. The outer joins keep the columns of an empty table.
SELECT table_name, column_name, coalesce(max(length(text)), 0)::INTEGER AS max_chars,
       coalesce(max(strlen(text)), 0)::INTEGER AS max_bytes,
       count(*) FILTER (strlen(text) > 256) AS rows_over_default,
       count(*) FILTER (strlen(text) > 65535) AS rows_over_limit,
       CASE WHEN max_bytes <= 256 THEN 256 WHEN max_bytes <= 1024 THEN 1024
            WHEN max_bytes <= 4096 THEN 4096 WHEN max_bytes <= 16384 THEN 16384
            WHEN max_bytes <= 65535 THEN 65535
       END AS suggested_width
FROM (
    SELECT 'transaction_data' AS table_name,
           unnest(['transaction_nature', 'payment_method', 'customer_id', 'memo']) AS column_name,
           unnest([transaction_nature, payment_method, customer_id, memo]) AS text
    FROM (SELECT 1) LEFT JOIN transaction_data ON true
    UNION ALL
    SELECT 'customer_data', unnest(['customer_id', 'customer_name']),
           unnest([customer_id, customer_name])
    FROM (SELECT 1) LEFT JOIN customer_data ON true
    UNION ALL
    SELECT 'product_info', 'product_name', product_name
    FROM (SELECT 1) LEFT JOIN product_info ON true
)
GROUP BY table_name, column_name
