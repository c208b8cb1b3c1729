-- Which table reads which other table.
SELECT DISTINCT source, table_name AS reader
FROM (SELECT table_name, unnest(inputs) AS source FROM ${log_events} WHERE event = 'start')
WHERE source <> table_name
