SELECT customer_id, customer_name, birthdate FROM (SELECT DISTINCT * FROM customer_dim) c WHERE year(current_date) - year(birthdate) BETWEEN 20 AND 30
