-- The exact profile of each ledger column.
SELECT column_name, coalesce(max(uses) FILTER (text IS NULL), 0) AS null_count,
       count(text) AS distinct_count, coalesce(max(uses) FILTER (text IS NOT NULL), 0) AS top_count,
       min(number) AS min_number, max(number) AS max_number
FROM (
    SELECT column_name, text, count(*) AS uses,
           if(regexp_matches(type, 'INT|DECIMAL'), TRY_CAST(text AS DECIMAL(38, 2)), NULL) AS number
    FROM ${ledger_cells}
    GROUP BY column_name, text, type
)
RIGHT JOIN (DESCRIBE transaction_data) USING (column_name)
GROUP BY column_name
