SELECT customer_id, customer_name, customer_since
FROM (SELECT DISTINCT * FROM customer_dim) c
ORDER BY customer_since ASC NULLS FIRST, customer_id
LIMIT 5
