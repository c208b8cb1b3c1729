-- The run log.
SELECT * EXCLUDE (inputs) FROM ${job_runs}
