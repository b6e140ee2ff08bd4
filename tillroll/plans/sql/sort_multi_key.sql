SELECT customer_id, state, city, customer_since FROM (SELECT DISTINCT * FROM customer_dim) c ORDER BY state NULLS FIRST, city NULLS FIRST, customer_since DESC NULLS LAST, customer_id
