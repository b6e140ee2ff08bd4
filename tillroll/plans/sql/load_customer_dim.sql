SELECT DISTINCT * FROM customer_dim
