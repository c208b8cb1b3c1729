-- Each contract's family, from everything that it can reach.
WITH RECURSIVE lines AS (FROM ${ledger_lines}),
links AS (
    SELECT own_key AS one, original_key AS other FROM lines
    UNION
    SELECT original_key, own_key FROM lines
),
reached AS (
    SELECT DISTINCT one AS contract, one AS label FROM links WHERE one IS NOT NULL
    UNION
    SELECT other, label FROM reached JOIN links ON one = contract WHERE other > label
),
members AS (
    FROM (SELECT contract, min(label) AS lowest FROM reached GROUP BY contract)
    LEFT JOIN (SELECT own_key AS contract, count(*) AS line_count FROM lines GROUP BY ALL)
        USING (contract)
)
SELECT contract[1] AS company_id, contract[2]::SMALLINT AS company_version,
       contract[3] AS branch_id, contract[4]::SMALLINT AS branch_version,
       contract[5] AS contract_number, contract[6]::SMALLINT AS contract_year,
       array_to_string(lowest, '|') AS family_key,
       count(*) OVER (PARTITION BY lowest) AS family_size,
       coalesce(sum(line_count) OVER (PARTITION BY lowest), 0)::BIGINT AS family_lines
FROM members
