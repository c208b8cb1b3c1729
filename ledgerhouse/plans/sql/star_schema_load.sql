-- Every line of a valid month with its listed, inferred or unknown contract.
WITH lines AS MATERIALIZED (FROM ${ledger_lines} WHERE is_valid_month),
listed AS MATERIALIZED (
    SELECT contract_sk, 'listed' AS member_kind,
           [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
               AS effective_key
    FROM ${contract_dimension}
),
inferred AS (
    SELECT (SELECT count(*) FROM listed)
               + row_number() OVER (ORDER BY min(process_month // 100), effective_key),
           'inferred', effective_key
    FROM lines ANTI JOIN listed USING (effective_key)
    WHERE effective_key IS NOT NULL
    GROUP BY effective_key
)
SELECT line_id, process_month, amount_balance,
       coalesce(contract_sk, 0) AS contract_sk, coalesce(member_kind, 'unknown') AS member_kind,
       effective_key[1] AS company_id, effective_key[2]::SMALLINT AS company_version,
       effective_key[3] AS branch_id, effective_key[4]::SMALLINT AS branch_version,
       effective_key[5] AS contract_number, effective_key[6]::SMALLINT AS contract_year
FROM lines LEFT JOIN (FROM listed UNION ALL FROM inferred) USING (effective_key)
