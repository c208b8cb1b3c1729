-- Groups of customers, by comparing all names of a country. The built-in distance counts bytes, so
-- it only narrows down the pairs that are then compared by code point.
WITH RECURSIVE names AS (
    SELECT DISTINCT trim(customer_id, ' ') AS id, country_id,
           regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM customer_data
    WHERE id <> ''
),
candidates AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other, a.name AS longer, b.name AS shorter
    FROM names a JOIN names b USING (country_id)
    WHERE b.name <> '' AND length(a.name) - length(b.name) IN (0, 1)
      AND levenshtein(a.name, b.name) <= 4
),
pairs AS (
    SELECT one, other
    FROM candidates
    WHERE list_bool_or([
        left(longer, cut) = left(shorter, cut)
        AND right(longer, length(longer) - cut - 1) = right(shorter, length(longer) - cut - 1)
        FOR cut IN range(length(longer))
    ])
),
links AS (FROM pairs UNION SELECT other, one FROM pairs),
reached AS (
    SELECT DISTINCT id, id AS label FROM names
    UNION
    SELECT other, label FROM reached JOIN links ON one = id WHERE other > label
)
SELECT id AS customer_id, min(label) AS master_customer_id,
       count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached
GROUP BY id
