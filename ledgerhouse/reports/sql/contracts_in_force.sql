-- Every listing against every month end of the reporting period.
SELECT strftime(month_start, '%Y%m')::INTEGER AS report_month, company_id, branch_id,
       count(DISTINCT contract_key) AS contract_count,
       count(DISTINCT contract_key) FILTER (in_regular) AS regular_count,
       count(DISTINCT contract_key) FILTER (NOT in_regular) AS special_count
FROM generate_series(TIMESTAMP '2019-07-01', TIMESTAMP '2022-06-01', INTERVAL 1 MONTH)
    AS m(month_start)
JOIN ${listed_contracts}
    ON last_day(month_start) BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
GROUP BY ALL
