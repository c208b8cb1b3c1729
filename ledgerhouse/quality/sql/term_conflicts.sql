-- Each term against all earlier terms of its contract.
WITH terms AS (
    SELECT DISTINCT company_id, company_version, branch_id, branch_version, contract_number,
           contract_year, start_date, end_date, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM (FROM customer_data UNION ALL BY NAME FROM special_customer_data)
    WHERE start_date <= last_day
)
SELECT later.* EXCLUDE (last_day),
       nullif(max(earlier.last_day), DATE '9999-12-31') AS covered_until,
       if(later.start_date <= max(earlier.last_day), 'overlap', 'gap') AS conflict
FROM terms later
JOIN terms earlier
    USING (company_id, company_version, branch_id, branch_version, contract_number, contract_year)
WHERE (earlier.start_date, earlier.last_day, earlier.end_date IS NULL)
    < (later.start_date, later.last_day, later.end_date IS NULL)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING later.start_date - 1 <> max(earlier.last_day)
