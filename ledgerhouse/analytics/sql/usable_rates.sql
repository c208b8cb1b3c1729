-- The greatest positive rate of each currency and valid month.
SELECT currency_id AS currency, rate_month, max(exchange_rate) AS rate
FROM exchange_rates
WHERE exchange_rate > 0 AND regexp_full_match(rate_month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY ALL
