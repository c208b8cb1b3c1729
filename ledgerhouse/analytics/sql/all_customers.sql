-- Both contract lists, each row once per partner.
SELECT customer_type, company_id, company_version, branch_id, branch_version,
       contract_number AS contract_num, contract_year, 0 AS offer_num, 0 AS territory_id,
       start_date, end_date, coalesce(partner_id, 0) AS partner_id
FROM (
    SELECT 1 AS customer_type, * FROM customer_data
    UNION ALL BY NAME
    SELECT 2 AS customer_type, * FROM special_customer_data
)
LEFT JOIN partner_info
    USING (company_id, company_version, branch_id, branch_version, contract_number, contract_year)
