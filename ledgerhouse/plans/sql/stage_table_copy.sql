-- A staged table equals its source.
FROM customer_data
