-- One numbered row per contract.
SELECT row_number() OVER (ORDER BY contract_key) AS contract_sk, * EXCLUDE (contract_key)
FROM (
    SELECT contract_key,
           company_id, company_version, branch_id, branch_version, contract_number, contract_year,
           bool_or(in_regular) AS is_regular, bool_or(NOT in_regular) AS is_special,
           min(start_date) AS start_date,
           if(bool_or(end_date IS NULL), NULL, max(end_date)) AS end_date,
           count(DISTINCT partner_id) AS partner_count,
           coalesce(min(partner_id), 0) AS lead_partner_id
    FROM ${listed_contracts}
    LEFT JOIN partner_info
    USING (company_id, company_version, branch_id, branch_version, contract_number, contract_year)
    GROUP BY ALL
)
