-- Each log row once, with the fields of its JSON object that have the expected type.
SELECT * EXCLUDE (object), object IS NOT NULL AS is_json,
       if(json_type(object, 'level') = 'VARCHAR', object ->> 'level', NULL) AS level,
       if(json_type(object, 'event') = 'VARCHAR', object ->> 'event', NULL) AS event,
       if(json_type(object, 'status') = 'VARCHAR', object ->> 'status', NULL) AS status,
       if(json_type(object, 'error') = 'VARCHAR', object ->> 'error', NULL) AS error,
       if(json_type(object, 'attempt') LIKE '%INT', TRY_CAST(object ->> 'attempt' AS BIGINT), NULL)
           AS attempt,
       if(json_type(object, 'workers') LIKE '%INT', TRY_CAST(object ->> 'workers' AS BIGINT), NULL)
           AS workers,
       if(json_type(object, 'rows') LIKE '%INT', TRY_CAST(object ->> 'rows' AS BIGINT), NULL)
           AS row_count,
       [json_extract_string(entry, '$') FOR entry IN json_extract(object, '$.inputs[*]')
        IF json_type(entry) = 'VARCHAR'] AS inputs
FROM (
    SELECT *, if(json_valid(message) AND regexp_matches(message, '^\s*\{'), message, NULL) AS object
    FROM (SELECT DISTINCT * FROM job_log)
)
