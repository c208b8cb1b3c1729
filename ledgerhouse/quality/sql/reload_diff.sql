-- The lines that differ between a month's newest delivery and the ledger.
WITH lines AS (
    SELECT DISTINCT process_month, line_id, delivery_id, amount_balance, to_json(v) AS content,
           max(delivery_id) OVER (PARTITION BY process_month) AS newest
    FROM ${month_versions} v
),
pairs AS (
    SELECT process_month, line_id, newest AS delivery_id,
           CASE WHEN stored.content IS NULL THEN 'added'
                WHEN delivered.content IS NULL THEN 'removed'
                ELSE 'changed'
           END AS change_kind,
           [name FOR name IN list_sort(json_keys(stored.content))
            IF name <> 'delivery_id'
               AND json_extract(stored.content, name) <> json_extract(delivered.content, name)
           ] AS differing,
           coalesce(delivered.amount_balance, 0)::DECIMAL(38, 2)
               - coalesce(stored.amount_balance, 0) AS balance_change
    FROM (FROM lines WHERE delivery_id IS NULL AND newest IS NOT NULL) stored
    FULL JOIN (FROM lines WHERE delivery_id = newest) delivered
        USING (process_month, line_id, newest)
)
SELECT process_month, line_id, delivery_id, change_kind,
       if(change_kind = 'changed', array_to_string(differing, ','), NULL) AS changed_columns,
       balance_change
FROM pairs
WHERE change_kind <> 'changed' OR len(differing) > 0
