WITH x AS (
  SELECT c.customer_id, CASE WHEN (year(current_date) - year(c.birthdate)) BETWEEN 10 AND 19 THEN '10-19' WHEN (year(current_date) - year(c.birthdate)) BETWEEN 20 AND 30 THEN '20-30'
    WHEN (year(current_date) - year(c.birthdate)) BETWEEN 31 AND 60 THEN '30-60' WHEN (year(current_date) - year(c.birthdate)) > 60 THEN '>60' END AS age_segment
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id)
SELECT customer_id, age_segment,
  CASE age_segment WHEN '10-19' THEN 'Puppy' WHEN '20-30' THEN 'a warehouse person with loading box'
    WHEN '30-60' THEN 'a moving truck' WHEN '>60' THEN 'Puppy' END AS image
FROM x
