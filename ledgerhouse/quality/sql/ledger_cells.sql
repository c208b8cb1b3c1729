-- One row per ledger row and column, with the value as text and its type.
SELECT row_month AS process_month, column_name, cell.text, cell.type
FROM (
    UNPIVOT (
        SELECT process_month AS row_month,
               {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS "\0"
        FROM transaction_data
    ) ON COLUMNS(* EXCLUDE (row_month)) INTO NAME column_name VALUE cell
)
