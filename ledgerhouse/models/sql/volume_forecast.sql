-- Least squares over 36 monthly counts with the empty months filled in.
WITH histories AS (
    SELECT company_id, branch_id,
           histogram(process_month // 100 * 12 + process_month % 100 - (2019 * 12 + 7)) AS counts
    FROM ${ledger_lines}
    WHERE is_valid_month AND process_month BETWEEN 201907 AND 202206
      AND company_id IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT company_id, branch_id, sum(counts[x])::BIGINT AS history_lines,
           regr_intercept(coalesce(counts[x], 0), x) AS intercept,
           regr_slope(coalesce(counts[x], 0), x) AS slope
    FROM (SELECT *, unnest(range(36))::INTEGER AS x FROM histories)
    GROUP BY ALL
)
SELECT company_id, branch_id, 202207 + ahead AS forecast_month, history_lines,
       greatest(intercept + slope * (36 + ahead), 0) AS expected_lines
FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM fits)
