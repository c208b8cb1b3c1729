-- The fact: each group with every matching row of the contract list.
SELECT *
FROM ${fact_groups}
LEFT JOIN (
    SELECT * EXCLUDE (offer_num, territory_id, partner_id)
             RENAME (customer_type AS contract_type, contract_num AS contract_number)
    FROM ${all_customers}
) USING (company_id, company_version, branch_id, branch_version, contract_number, contract_year)
