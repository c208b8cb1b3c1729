-- Every log row with its day, for a log so small that each day fits in one file.
SELECT logged_at::DATE AS log_date, log_id, job_run_id, job_name, table_name, logged_at, message,
       1::BIGINT AS day_files
FROM job_log
