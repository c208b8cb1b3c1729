-- Control totals per stage folder.
SELECT folder, count(*) AS row_count, count(DISTINCT line_id) AS line_count,
       sum(amount_tech) AS amount_tech, sum(amount_balance) AS amount_balance
FROM ${foldered_rows}
GROUP BY folder
