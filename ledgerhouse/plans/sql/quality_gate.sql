-- The checks of each delivery.
WITH short AS (
    SELECT delivery_id, count(*) AS months
    FROM (SELECT delivery_id, process_month, count(*) AS size FROM ${month_versions} GROUP BY ALL) m
    WHERE size < 0.9 * (SELECT count(*) FROM transaction_data WHERE process_month = m.process_month)
    GROUP BY delivery_id
),
measures AS (
    SELECT delivery_id, count(*) AS row_count,
           count(*) FILTER (
               regexp_full_match(process_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') IS NOT TRUE
           ) AS bad_month_rows,
           count(*) - count(amount_balance) AS null_amount_rows,
           coalesce(max(months), 0) AS short_months
    FROM transaction_reloads LEFT JOIN short USING (delivery_id)
    GROUP BY delivery_id
)
SELECT *,
       concat_ws(',', if(bad_month_rows > 0, 'month', NULL),
                 if(null_amount_rows > 0.05 * row_count, 'amount', NULL),
                 if(short_months > 0, 'volume', NULL)) AS failed_checks,
       if(failed_checks = '', NULL, 'ValidationError') AS error_type,
       if(failed_checks = '', row_count, 0) AS published_rows
FROM measures
