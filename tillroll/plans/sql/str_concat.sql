SELECT customer_id, customer_name || ' <' || email || '>' AS contact FROM (SELECT DISTINCT * FROM customer_dim) c
