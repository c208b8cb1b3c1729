-- Each line once, with four texts trimmed.
SELECT line_id, copies, clean[1] AS transaction_customer_id, clean[2] AS transaction_nature,
       clean[3] AS payment_method, clean[4] AS memo, product_year AS product_annum,
       clean IS DISTINCT FROM texts AS was_changed
FROM (
    SELECT *, [nullif(trim(text, ' '), '') FOR text IN texts] AS clean
    FROM (
        SELECT line_id, product_year, count(*) AS copies,
               [customer_id, transaction_nature, payment_method, memo] AS texts
        FROM transaction_data
        GROUP BY ALL
    )
)
