SELECT customer_id, concat_ws(', ', city, state) AS place FROM (SELECT DISTINCT * FROM customer_dim) c
