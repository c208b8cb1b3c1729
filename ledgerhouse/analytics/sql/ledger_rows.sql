-- Every ledger row with its month's validity and its contract keys as lists, null if incomplete.
WITH keyed AS (
    SELECT *,
           [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
               AS own,
           [original_company_id, original_company_version, original_branch_id,
            original_branch_version, original_contract_number, original_contract_year] AS original
    FROM transaction_data
)
SELECT * EXCLUDE (own, original),
       coalesce(regexp_full_match(process_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])'), false)
           AS is_valid_month,
       if(list_count(own) = 6, own, NULL) AS own_key,
       if(list_count(original) = 6, original, NULL) AS original_key,
       if(transaction_nature IN ('IN', 'EX', 'OT'), own, original) AS booked_on,
       if(list_count(booked_on) = 6, booked_on, NULL) AS effective_key
FROM keyed
