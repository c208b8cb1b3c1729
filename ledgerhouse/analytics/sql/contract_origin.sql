-- Each contract's root, found by walking one parent at a time.
WITH RECURSIVE lines AS (FROM ${ledger_lines}),
parents AS (
    SELECT own_key AS child, last(original_key ORDER BY posted_at, line_id) AS parent
    FROM lines
    WHERE own_key <> original_key
    GROUP BY own_key
),
contracts AS (
    SELECT DISTINCT contract
    FROM (SELECT unnest([own_key, original_key]) AS contract FROM lines)
    WHERE contract IS NOT NULL
),
walks AS (
    SELECT contract, contract AS root, [contract] AS visited FROM contracts
    UNION ALL
    SELECT contract, parent, list_append(visited, parent)
    FROM walks JOIN parents ON child = root
    WHERE NOT list_contains(visited, parent)
)
SELECT contract[1] AS company_id, contract[2]::SMALLINT AS company_version,
       contract[3] AS branch_id, contract[4]::SMALLINT AS branch_version,
       contract[5] AS contract_number, contract[6]::SMALLINT AS contract_year,
       root[1] AS root_company_id, root[2]::SMALLINT AS root_company_version,
       root[3] AS root_branch_id, root[4]::SMALLINT AS root_branch_version,
       root[5] AS root_contract_number, root[6]::SMALLINT AS root_contract_year,
       (len(visited) - 1)::INTEGER AS depth, root IS NULL AS reaches_cycle
FROM contracts
LEFT JOIN (FROM walks ANTI JOIN parents ON child = root) USING (contract)
