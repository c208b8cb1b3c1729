-- The runs that may be stored.
FROM ${judged_runs} WHERE status = 'written'
