-- The create-table statement of each declared table.
SELECT table_name,
       'CREATE TABLE IF NOT EXISTS ' || table_name || ' ('
           || string_agg(column_name || ' ' || coalesce(mapped, 'VARCHAR'), ', '
                         ORDER BY column_no, column_name)
           || ')' AS ddl,
       count(*) AS column_count, count(*) - count(mapped) AS fallback_columns
FROM (
    SELECT *,
           CASE WHEN data_type IN ('tinyint', 'smallint', 'short') THEN 'SMALLINT'
                WHEN data_type IN ('bigint', 'long') THEN 'BIGINT'
                WHEN data_type = 'int' THEN 'INTEGER'
                WHEN data_type = 'float' THEN 'REAL'
                WHEN data_type = 'double' THEN 'DOUBLE PRECISION'
                WHEN data_type = 'binary' THEN 'BYTEA'
                WHEN data_type = 'string' THEN 'VARCHAR'
                WHEN regexp_full_match(data_type, 'boolean|timestamp|date|decimal(\(\d+,\d+\))?')
                    THEN upper(data_type)
           END AS mapped
    FROM catalog_columns
)
GROUP BY table_name
