SELECT s.cust_usage, CASE WHEN (year(current_date) - year(c.birthdate)) BETWEEN 10 AND 19 THEN '10-19' WHEN (year(current_date) - year(c.birthdate)) BETWEEN 20 AND 30 THEN '20-30'
    WHEN (year(current_date) - year(c.birthdate)) BETWEEN 31 AND 60 THEN '30-60' WHEN (year(current_date) - year(c.birthdate)) > 60 THEN '>60' END AS age_segment, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY 1, 2
