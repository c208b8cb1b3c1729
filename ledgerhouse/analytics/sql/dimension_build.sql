-- The product master with one column renamed.
SELECT * RENAME (product_year AS product_annum) FROM product_info
