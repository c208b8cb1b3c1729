-- The fact at five depths.
SELECT depth, if(depth >= 1, process_month // 100, NULL) AS process_year,
       if(depth >= 2, company_id, NULL) AS company_id, if(depth >= 3, branch_id, NULL) AS branch_id,
       if(depth >= 4, account_code, NULL) AS account_code, count(*) AS fact_rows,
       coalesce(sum(amount_national) FILTER (amount_national > 0), 0) AS debit,
       coalesce(sum(amount_national) FILTER (amount_national < 0), 0) AS credit,
       coalesce(sum(amount_national), 0) AS net
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM ${fact_build})
GROUP BY ALL
