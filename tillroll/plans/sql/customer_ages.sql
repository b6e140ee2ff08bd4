SELECT customer_id, CAST(year(current_date) - year(birthdate) AS INTEGER) AS age FROM (SELECT DISTINCT * FROM customer_dim) c
