-- Least squares per job, with the error taken from the residuals themselves.
WITH points AS (
    SELECT job_name, row_count / workers / 1000 AS x, duration_ms / 1000 AS y
    FROM ${job_runs}
    WHERE status = 'succeeded' AND row_count IS NOT NULL AND duration_ms IS NOT NULL AND workers > 0
),
fits AS (
    SELECT job_name, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY job_name
    HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT job_name, count(*) AS run_count, intercept AS startup_seconds, slope AS seconds_per_thousand,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_seconds
FROM points LEFT JOIN fits USING (job_name)
GROUP BY ALL
