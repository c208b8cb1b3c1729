-- Every ledger row with a map from each business rule to whether the row breaks it.
SELECT line_id, process_month, company_id,
       MAP {
           'amount_too_large': abs(amount_balance) > 1000000,
           'claim_without_number': transaction_type IN (3, 4) AND claim_number IS NULL,
           'incomplete_contract': effective_key IS NULL,
           'invalid_month': NOT is_valid_month,
           'missing_amount': amount_tech IS NULL OR amount_balance IS NULL,
           'posted_early':
               is_valid_month AND try_strptime(process_month::VARCHAR, '%Y%m') > posted_at,
           'sign_mismatch': sign(amount_tech) * sign(amount_balance) < 0
       } AS broken
FROM ${ledger_rows}
