-- The features that customers are segmented by.
SELECT trim(customer_id, ' ') AS customer_id, ln(count(*)) AS activity,
       avg(ln(1 + abs(coalesce(amount_tech, 0))::DOUBLE)) AS magnitude,
       count(claim_number) / count(*) AS claim_share
FROM ${ledger_lines}
WHERE trim(customer_id, ' ') <> ''
GROUP BY ALL
