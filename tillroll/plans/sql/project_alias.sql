SELECT customer_id AS id, customer_name AS name, city AS town FROM (SELECT DISTINCT * FROM customer_dim) c
