-- Each delivered month against the version before it.
SELECT *,
       CASE WHEN previous_rows = 0 THEN 'new'
            WHEN delivered_rows < 0.9 * previous_rows THEN 'short'
            WHEN delivered_rows > 1.1 * previous_rows THEN 'grown'
            ELSE 'ok'
       END AS verdict
FROM (
    SELECT delivery_id, process_month, count(*) AS delivered_rows,
           count(DISTINCT line_id) AS delivered_lines,
           lag(count(*), 1, 0) OVER (PARTITION BY process_month ORDER BY delivery_id NULLS FIRST)
               AS previous_rows
    FROM ${month_versions}
    GROUP BY delivery_id, process_month
)
WHERE delivery_id IS NOT NULL
