-- One row per result row and column: the cell, and its typed value as text, null if unreadable.
WITH cells AS (
    SELECT row_id, run_id, r.table_name, status, r.column_name, data_type,
           cells[list_position(names, r.column_name)] AS cell, trim(cell, ' ') AS text,
           regexp_extract(text, '^([+-]?\d+)(\.\d*)?$', 1) AS whole
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM ${judged_runs}) r
    JOIN procedure_rows USING (run_id)
    LEFT JOIN catalog_columns c
        ON c.table_name = 'latest_' || r.table_name AND c.column_name = r.column_name
)
SELECT row_id, run_id, table_name, status, column_name, data_type, cell,
       CASE data_type
           WHEN 'smallint' THEN TRY_CAST(whole AS SMALLINT)::VARCHAR
           WHEN 'int' THEN TRY_CAST(whole AS INTEGER)::VARCHAR
           WHEN 'bigint' THEN TRY_CAST(whole AS BIGINT)::VARCHAR
           WHEN 'decimal(18,2)' THEN TRY_CAST(
               regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2)
           )::VARCHAR
           WHEN 'date' THEN TRY_CAST(regexp_extract(
               text, '^(\d{4}-\d\d-\d\d)([ T]\d\d?:\d\d(:\d\d(\.\d+)?)?(Z| ?[+-][\d:]{2,5})?)?$', 1
           ) AS DATE)::VARCHAR
           WHEN 'timestamp' THEN TRY_CAST(
               regexp_extract(text, '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?$')
               AS TIMESTAMP
           )::VARCHAR
           WHEN 'boolean' THEN CASE
               WHEN lower(text) IN ('1', 't', 'true', 'y', 'yes') THEN 'true'
               WHEN lower(text) IN ('0', 'f', 'false', 'n', 'no') THEN 'false'
           END
           ELSE cell
       END AS value
FROM cells
