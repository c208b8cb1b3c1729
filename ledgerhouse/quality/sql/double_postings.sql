-- Double postings, from all pairs of alike lines.
WITH lines AS (FROM ${ledger_lines} WHERE amount_tech <> 0)
SELECT later.line_id, later.transaction_id, amount_tech,
       first(earlier.line_id ORDER BY earlier.posted_at, earlier.line_id) AS earlier_line_id,
       min(earlier.posted_at) AS earlier_posted_at
FROM lines later
JOIN lines earlier
    USING (own_key, account_id, account_version, transaction_type, currency_id, amount_tech)
WHERE earlier.transaction_id <> later.transaction_id
  AND (earlier.posted_at, earlier.line_id) < (later.posted_at, later.line_id)
  AND earlier.posted_at >= later.posted_at - INTERVAL 10 MINUTE
GROUP BY ALL
