-- Every version of every month, compared with the one before by its full content.
SELECT delivery_id, process_month, len(content) AS line_count,
       content = lag(content) OVER (PARTITION BY process_month ORDER BY delivery_id NULLS FIRST)
           AS same_as_previous
FROM (
    SELECT delivery_id, process_month,
           list_sort(list(DISTINCT to_json(struct_update(v, delivery_id := 0))::VARCHAR)) AS content
    FROM ${month_versions} v
    GROUP BY delivery_id, process_month
)
