-- The contract list of the last good run up to each audit moment.
SELECT * EXCLUDE (row_id, partner_id)
FROM (
    SELECT as_of, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM (SELECT unnest(['2022-08-01', '2022-08-15', '2022-09-01']::TIMESTAMP[]) AS as_of)
    JOIN ${good_runs} ON started_at <= as_of
    WHERE table_name = 'customer_data'
    GROUP BY as_of
)
JOIN ${typed_contract_rows} USING (run_id)
