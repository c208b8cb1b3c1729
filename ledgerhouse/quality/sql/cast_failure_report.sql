-- Null and unreadable cells per good run and typed column.
SELECT run_id, column_name, data_type, count(*) AS cell_count, count(*) - count(cell) AS null_cells,
       count(cell) - count(value) AS failed_cells,
       arg_min(cell, row_id) FILTER (cell IS NOT NULL AND value IS NULL) AS first_failed_text
FROM ${typed_cells}
WHERE status = 'written' AND regexp_full_match(data_type, '.*int|decimal.*|date|timestamp|boolean')
GROUP BY ALL
