-- Each month in its newest version.
SELECT process_month, delivery_id, line_id, account_id, amount_balance FROM ${newest_month_rows}
