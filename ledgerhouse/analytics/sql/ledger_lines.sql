-- One row per ledger line.
SELECT DISTINCT * FROM ${ledger_rows}
