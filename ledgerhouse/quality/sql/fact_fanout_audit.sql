-- The contracts of the fact that match several rows of the contract list.
WITH listings AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year,
           count(*) FILTER (in_regular) AS regular_rows,
           count(*) FILTER (NOT in_regular) AS special_rows
    FROM ${listed_contracts}
    GROUP BY ALL
),
partners AS (
    SELECT * EXCLUDE (partner_id), count(*) AS partner_rows FROM partner_info GROUP BY ALL
),
matches AS (
    SELECT company_id, company_version, branch_id, branch_version,
           contract_num AS contract_number, contract_year, count(*) AS match_count
    FROM ${all_customers}
    GROUP BY ALL
),
amounts AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year,
           count(*) AS fact_groups, sum(amount_national) AS amount_once
    FROM ${fact_groups}
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(partner_rows, 0) AS partner_rows),
       (amount_once * (match_count - 1))::DECIMAL(38, 6) AS amount_overstated
FROM listings NATURAL LEFT JOIN partners NATURAL JOIN matches NATURAL JOIN amounts
WHERE match_count > 1
