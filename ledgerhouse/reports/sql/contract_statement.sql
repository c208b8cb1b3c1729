-- Running balances, with one window per contract and currency.
SELECT line_id,
       effective_key[1] AS company_id, effective_key[2]::SMALLINT AS company_version,
       effective_key[3] AS branch_id, effective_key[4]::SMALLINT AS branch_version,
       effective_key[5] AS contract_number, effective_key[6]::SMALLINT AS contract_year,
       balance_currency_id, row_number() OVER entries AS entry_no, amount_balance,
       coalesce(sum(amount_balance) OVER entries, 0) AS running_balance
FROM ${ledger_lines}
WHERE effective_key IS NOT NULL AND balance_currency_id IS NOT NULL
WINDOW entries AS (PARTITION BY effective_key, balance_currency_id ORDER BY posted_at, line_id)
