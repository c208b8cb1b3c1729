-- One record per customer, by majority where rows disagree.
WITH listings AS (
    SELECT trim(customer_id, ' ') AS id, country_id, start_date,
           regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g') AS name,
           [company_id, company_version, branch_id, branch_version, contract_number, contract_year]
               AS contract_key
    FROM (SELECT DISTINCT * FROM customer_data)
    WHERE id <> ''
),
names AS (
    SELECT id, first(name ORDER BY uses DESC, name) AS customer_name
    FROM (SELECT id, name, count(*) AS uses FROM listings WHERE name <> '' GROUP BY ALL)
    GROUP BY id
),
countries AS (
    SELECT id, first(country_id ORDER BY uses DESC, country_id) AS country_id
    FROM (SELECT id, country_id, count(country_id) AS uses FROM listings GROUP BY ALL)
    GROUP BY id
),
totals AS (
    SELECT id, min(start_date) AS first_start,
           count(DISTINCT contract_key) FILTER (list_count(contract_key) = 6) AS contract_count
    FROM listings
    GROUP BY id
),
postings AS (
    SELECT trim(customer_id, ' ') AS id, max(posted_at) AS last_posted_at
    FROM transaction_data
    GROUP BY ALL
)
SELECT id AS customer_id, customer_name, country_id, contract_count, first_start, last_posted_at
FROM totals LEFT JOIN names USING (id) LEFT JOIN countries USING (id) LEFT JOIN postings USING (id)
