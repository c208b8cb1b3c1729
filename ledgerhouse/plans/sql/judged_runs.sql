-- Every procedure run with its row count and what an extraction makes of it.
SELECT *,
       CASE WHEN error_text IS NOT NULL THEN 'failed'
            WHEN list_unique(names) < len(names) THEN 'schema_error'
            WHEN row_count = 0 OR coalesce(len(names), 0) = 0 THEN 'empty'
            ELSE 'written'
       END AS status
FROM (
    SELECT *, [lower(name) FOR name IN column_names] AS names,
           (SELECT count(*) FROM procedure_rows p WHERE p.run_id = r.run_id) AS row_count
    FROM procedure_runs r
)
