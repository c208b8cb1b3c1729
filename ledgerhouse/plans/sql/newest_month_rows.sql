-- Each valid month in its newest version.
FROM ${month_versions}
QUALIFY delivery_id IS NOT DISTINCT FROM max(delivery_id) OVER (PARTITION BY process_month)
