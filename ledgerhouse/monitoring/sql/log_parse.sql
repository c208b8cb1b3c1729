-- Every message by its form.
SELECT log_id,
       CASE WHEN is_json THEN 'json' WHEN written_at IS NOT NULL THEN 'text' ELSE 'other' END
           AS message_form,
       if(written_at IS NULL, level, line.level) AS log_level, event AS event_name, written_at,
       if(written_at IS NULL, error, line.rest) AS detail
FROM (
    SELECT *,
           regexp_extract(message, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}): ([A-Z]+): (.*)',
                          ['stamp', 'level', 'rest']) AS line,
           try_strptime(line['stamp'], '%Y-%m-%d %H:%M:%S,%g') AS written_at
    FROM ${log_events}
)
