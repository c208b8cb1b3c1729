-- Each account and month against all of the account's monthly totals up to it.
WITH totals AS (
    SELECT company_id, account_code, process_month AS booked, sum(amount_national) AS amount
    FROM ${fact_build}
    GROUP BY ALL
)
SELECT company_id, account_code, month::INTEGER AS process_month,
       coalesce(sum(amount) FILTER (booked = month), 0) AS movement,
       coalesce(sum(amount) FILTER (booked // 100 = month // 100), 0) AS year_to_date,
       coalesce(sum(amount), 0) AS balance,
       if(min(booked) <= month - 100, coalesce(sum(amount) FILTER (booked = month - 100), 0), NULL)
           AS prior_year_movement
FROM (
    SELECT *, unnest(generate_series(booked, (SELECT max(booked) FROM totals))) AS month FROM totals
)
WHERE month % 100 BETWEEN 1 AND 12
GROUP BY company_id, account_code, month
