-- The ten largest customers per year and company.
SELECT process_month // 100 AS process_year, company_id,
       (row_number() OVER (
           PARTITION BY process_year, company_id
           ORDER BY sum(amount_national) DESC, transaction_customer_id
       ))::INTEGER AS customer_rank,
       transaction_customer_id, sum(amount_national) AS amount_national,
       count(DISTINCT transaction_id) AS transaction_count
FROM ${fact_build}
WHERE company_id IS NOT NULL AND amount_national IS NOT NULL AND transaction_customer_id <> ''
GROUP BY process_year, company_id, transaction_customer_id
QUALIFY customer_rank <= 10
