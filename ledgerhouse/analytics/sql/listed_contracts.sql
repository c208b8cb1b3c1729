-- The rows of both contract lists whose key is complete, with the key as a list too.
SELECT *, [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
              AS contract_key
FROM (
    SELECT true AS in_regular, * FROM customer_data
    UNION ALL BY NAME
    SELECT false AS in_regular, * FROM special_customer_data
)
WHERE list_count(contract_key) = 6
