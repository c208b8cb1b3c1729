-- The first shape that 95% of a column's filled cells have.
WITH counted AS (
    SELECT table_name, column_name, count(text) AS filled_cells,
           [count(*) FILTER (lower(text) IN ('true', 'false')),
            count(*) FILTER (regexp_full_match(text, '[+-]?\d{1,18}')),
            count(*) FILTER (regexp_full_match(text, '[+-]?\d+(\.\d+)?')),
            count(*) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d')),
            count(*) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?'))
           ] AS fitting
    FROM (
        SELECT *, nullif(trim(cell, ' '), '') AS text FROM ${typed_cells} WHERE status = 'written'
    )
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(['boolean', 'bigint', 'decimal', 'date', 'timestamp'][chosen], 'string')
           AS inferred_type,
       filled_cells, coalesce(filled_cells - fitting[chosen], 0) AS misfit_cells
FROM (
    SELECT *, list_position([n > 0 AND n >= 0.95 * filled_cells FOR n IN fitting], true) AS chosen
    FROM counted
)
