-- Each contract's stretches of consecutive good runs in one state.
WITH runs AS (
    SELECT run_id, started_at, row_number() OVER in_order AS run_no,
           lead(started_at) OVER in_order AS next_at
    FROM ${good_runs}
    WHERE table_name = 'customer_data'
    WINDOW in_order AS (ORDER BY started_at, run_id)
),
states AS (
    SELECT struct_pack(company_id, company_version, branch_id, branch_version, contract_number,
                       contract_year) AS contract,
           struct_pack(customer_id := trim(customer_id, ' '), start_date, end_date) AS state,
           run_no, started_at, next_at
    FROM ${typed_contract_rows} JOIN runs USING (run_id)
    WHERE list_count([company_id, company_version, branch_id, branch_version, contract_number,
                      contract_year]) = 6
    QUALIFY row_number() OVER (PARTITION BY contract, run_no ORDER BY row_id DESC) = 1
),
stretches AS (
    SELECT contract, state, max(run_no) AS last_no, min(started_at) AS valid_from,
           last(next_at ORDER BY run_no) AS valid_to
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY contract, state ORDER BY run_no) AS shift
        FROM states
    )
    GROUP BY contract, state, shift
)
SELECT unnest(s.contract),
       (row_number() OVER (PARTITION BY s.contract ORDER BY last_no))::INTEGER AS version_no,
       unnest(s.state), valid_from, valid_to,
       CASE WHEN next.run_no IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END
           AS ended_by
FROM stretches s
LEFT JOIN states next ON next.contract = s.contract AND next.run_no = last_no + 1
