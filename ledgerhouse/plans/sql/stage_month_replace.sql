-- The stage after all deliveries.
SELECT process_month // 100 AS stage_year, right(process_month::VARCHAR, 2) AS stage_month,
       delivery_id, line_id, process_month, account_id, amount_tech, amount_balance
FROM ${newest_month_rows}
