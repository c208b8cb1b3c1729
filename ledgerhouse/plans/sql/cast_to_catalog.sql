-- Every extracted ledger row, typed.
SELECT row_id, run_id,
       v['line_id']::BIGINT AS line_id,
       v['transaction_id']::BIGINT AS transaction_id,
       v['posted_at']::TIMESTAMP AS posted_at,
       v['process_month']::INTEGER AS process_month,
       v['process_number']::BIGINT AS process_number,
       v['account_id']::BIGINT AS account_id,
       v['account_version']::SMALLINT AS account_version,
       v['transaction_type']::INTEGER AS transaction_type,
       v['transaction_nature'] AS transaction_nature,
       v['payment_method'] AS payment_method,
       v['is_capital']::BOOLEAN AS is_capital,
       v['policy_number']::BIGINT AS policy_number,
       v['claim_number']::BIGINT AS claim_number,
       v['company_id']::BIGINT AS company_id,
       v['company_version']::SMALLINT AS company_version,
       v['branch_id']::BIGINT AS branch_id,
       v['branch_version']::SMALLINT AS branch_version,
       v['contract_number']::BIGINT AS contract_number,
       v['contract_year']::SMALLINT AS contract_year,
       v['original_company_id']::BIGINT AS original_company_id,
       v['original_company_version']::SMALLINT AS original_company_version,
       v['original_branch_id']::BIGINT AS original_branch_id,
       v['original_branch_version']::SMALLINT AS original_branch_version,
       v['original_contract_number']::BIGINT AS original_contract_number,
       v['original_contract_year']::SMALLINT AS original_contract_year,
       v['customer_id'] AS customer_id,
       v['customer_type']::SMALLINT AS customer_type,
       v['country_id']::BIGINT AS country_id,
       v['product_id']::BIGINT AS product_id,
       v['product_number']::BIGINT AS product_number,
       v['product_year']::SMALLINT AS product_year,
       v['category_id']::BIGINT AS category_id,
       v['subcategory_id']::BIGINT AS subcategory_id,
       v['partner_id']::BIGINT AS partner_id,
       v['currency_id']::BIGINT AS currency_id,
       v['balance_currency_id']::BIGINT AS balance_currency_id,
       v['amount_tech']::DECIMAL(18, 2) AS amount_tech,
       v['amount_balance']::DECIMAL(18, 2) AS amount_balance,
       v['memo'] AS memo
FROM ${typed_records}
WHERE table_name = 'transaction_data'
