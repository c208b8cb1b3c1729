-- Rows with incomplete or unknown keys per month and link.
WITH links AS (
    SELECT process_month, unnest(['account', 'currency', 'product', 'contract']) AS link_name,
           unnest([[account_id, account_version], [balance_currency_id], [product_id],
                   coalesce(effective_key, [NULL])]) AS key
    FROM ${ledger_rows}
),
known AS (
    SELECT 'account' AS link_name, [account_id, account_version] AS key FROM account_info
    UNION SELECT 'currency', [currency_id] FROM exchange_rates
    UNION SELECT 'product', [product_id] FROM product_info
    UNION SELECT 'contract', contract_key FROM ${listed_contracts}
)
SELECT process_month, link_name, count(*) AS checked_rows,
       count(*) FILTER (NOT is_complete) AS null_key_rows,
       count(*) FILTER (is_complete AND is_unknown) AS orphan_rows,
       count(DISTINCT key) FILTER (is_complete AND is_unknown) AS orphan_keys
FROM (
    SELECT links.*, list_count(links.key) = len(links.key) AS is_complete,
           known.link_name IS NULL AS is_unknown
    FROM links LEFT JOIN known USING (link_name, key)
)
GROUP BY ALL
