-- The typed rows of each table's last good run.
FROM ${typed_contract_rows}
JOIN (
    SELECT table_name, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM ${good_runs}
    GROUP BY table_name
) USING (run_id)
