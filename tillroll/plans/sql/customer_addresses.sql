SELECT customer_id, concat_ws(', ', address, city, state, CAST(pincode AS VARCHAR)) AS full_address FROM (SELECT DISTINCT * FROM customer_dim) c
