-- The load journal of a job that never stops.
WITH deliveries AS (
    SELECT delivery_id, if(count(process_month) = count(*), 'published', 'refused') AS status,
           count(DISTINCT process_month) AS month_count
    FROM transaction_reloads
    GROUP BY delivery_id
),
loads AS (
    SELECT delivery_id, count(*) AS inserted,
           lag(count(*)) OVER (PARTITION BY process_month ORDER BY delivery_id NULLS FIRST)
               AS deleted
    FROM (FROM transaction_reloads UNION ALL BY NAME FROM transaction_data)
    ANTI JOIN (FROM deliveries WHERE status = 'refused') USING (delivery_id)
    GROUP BY delivery_id, process_month
)
SELECT *,
       ((SELECT count(process_month) FROM transaction_data)
        + sum(rows_inserted - rows_deleted) OVER (ORDER BY delivery_id))::BIGINT AS rows_after
FROM (
    SELECT delivery_id, status, month_count, coalesce(sum(deleted), 0)::BIGINT AS rows_deleted,
           coalesce(sum(inserted), 0)::BIGINT AS rows_inserted
    FROM deliveries LEFT JOIN loads USING (delivery_id)
    GROUP BY ALL
)
