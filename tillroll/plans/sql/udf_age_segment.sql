SELECT customer_id, CASE WHEN a BETWEEN 10 AND 19 THEN '10-19' WHEN a BETWEEN 20 AND 30 THEN '20-30'
  WHEN a BETWEEN 31 AND 60 THEN '30-60' WHEN a > 60 THEN '>60' END AS age_segment
FROM (SELECT customer_id, year(current_date) - year(birthdate) AS a FROM (SELECT DISTINCT * FROM customer_dim) c)
