-- Lines against every term of their contract.
SELECT line_id, process_month, contract_number,
       CASE WHEN bool_and(starts_later) THEN 'before' WHEN bool_and(ended_earlier) THEN 'after'
            ELSE 'between' END AS placement,
       is_claim
FROM (
    SELECT line_id, process_month, term.contract_number, claim_number IS NOT NULL AS is_claim,
           try_strptime(process_month::VARCHAR, '%Y%m')::DATE AS first_day,
           coalesce(start_date > last_day(first_day), false) AS starts_later,
           coalesce(end_date < first_day, false) AS ended_earlier
    FROM ${ledger_lines} JOIN ${listed_contracts} term ON contract_key = effective_key
    WHERE is_valid_month AND coalesce(start_date <= end_date, true)
)
GROUP BY line_id, process_month, contract_number, is_claim
HAVING bool_and(starts_later OR ended_earlier)
