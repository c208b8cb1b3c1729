-- The stored contracts merged with the latest extract.
WITH sides AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year,
           is_source,
           struct_pack(customer_id := trim(customer_id, ' '), start_date, end_date) AS state
    FROM (
        SELECT true AS is_source, * FROM ${extract_latest}
        UNION ALL BY NAME
        SELECT false AS is_source, * FROM customer_data
    )
    WHERE list_count([company_id, company_version, branch_id, branch_version, contract_number,
                      contract_year]) = 6
    QUALIFY row_number() OVER (
        PARTITION BY company_id, company_version, branch_id, branch_version, contract_number,
                     contract_year, is_source
        ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST,
                 trim(customer_id, ' ') DESC NULLS LAST
    ) = 1
),
merged AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year,
           last(state ORDER BY is_source) AS winner,
           CASE WHEN bool_and(is_source) THEN 'inserted'
                WHEN NOT bool_or(is_source) THEN 'retained'
                WHEN count(DISTINCT state) = 1 THEN 'unchanged'
                ELSE 'updated'
           END AS merge_action
    FROM sides
    GROUP BY ALL
)
SELECT * EXCLUDE (winner, merge_action), unnest(winner), merge_action FROM merged
