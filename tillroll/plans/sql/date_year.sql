SELECT CAST(year(birthdate) AS INTEGER) AS birth_year, count(*) AS customers FROM (SELECT DISTINCT * FROM customer_dim) c GROUP BY 1
