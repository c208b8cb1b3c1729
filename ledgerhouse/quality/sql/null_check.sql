-- Nulls and blanks per month and column.
SELECT process_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       column_name IN ('process_month', 'account_id', 'account_version', 'balance_currency_id',
                       'amount_balance') AS is_required,
       NOT (is_required AND null_count > 0) AS passed
FROM ${ledger_cells}
GROUP BY process_month, column_name
