-- Every result row, read as a row of a contract or partner list.
SELECT row_id, run_id,
       v['company_id']::BIGINT AS company_id,
       v['company_version']::SMALLINT AS company_version,
       v['branch_id']::BIGINT AS branch_id,
       v['branch_version']::SMALLINT AS branch_version,
       v['contract_number']::BIGINT AS contract_number,
       v['contract_year']::SMALLINT AS contract_year,
       v['start_date']::DATE AS start_date,
       v['end_date']::DATE AS end_date,
       v['customer_id'] AS customer_id,
       v['customer_name'] AS customer_name,
       v['country_id']::BIGINT AS country_id,
       v['partner_id']::BIGINT AS partner_id
FROM ${typed_records}
