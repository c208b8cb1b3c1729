-- The ledger's own months, and the newest version of the months that it lacks.
SELECT process_month // 100 AS stage_year, process_month % 100 AS stage_month,
       delivery_id IS NOT NULL AS is_new, count(*) AS row_count, max(posted_at) AS last_posted_at
FROM (
    FROM ${month_versions}
    QUALIFY rank() OVER (PARTITION BY process_month ORDER BY delivery_id DESC NULLS FIRST) = 1
)
GROUP BY ALL
