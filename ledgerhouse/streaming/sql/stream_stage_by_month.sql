-- Each line once, with its stage folder.
SELECT DISTINCT line_id, folder, posted_at, amount_balance FROM ${foldered_rows}
