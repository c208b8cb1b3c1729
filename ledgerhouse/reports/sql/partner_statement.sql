-- Partners' shares, worked out in whole cents.
WITH totals AS (
    SELECT effective_key, process_month // 100 AS process_year, currency_id,
           (sum(amount_tech) * 100)::HUGEINT AS cents
    FROM ${ledger_lines}
    WHERE is_valid_month AND effective_key IS NOT NULL AND currency_id IS NOT NULL
      AND amount_tech IS NOT NULL
    GROUP BY ALL
),
syndicates AS (
    SELECT [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
               AS effective_key,
           list(DISTINCT coalesce(partner_id, 0)) AS members
    FROM partner_info
    GROUP BY ALL
)
SELECT partner_id, process_year, currency_id, count(*) AS contract_count,
       (sum(cents // size + if(partner_id = lead_id, cents % size, 0))::DECIMAL(36, 0) * 0.01)
           ::DECIMAL(38, 2) AS amount_share
FROM (
    SELECT *, unnest(coalesce(members, [0])) AS partner_id, coalesce(len(members), 1) AS size,
           coalesce(list_min(members), 0) AS lead_id
    FROM totals LEFT JOIN syndicates USING (effective_key)
)
GROUP BY ALL
