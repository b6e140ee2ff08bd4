SELECT s.cust_usage, c.customer_name, count(s.amount_paid) AS purchase_activity
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY s.cust_usage, c.customer_name
HAVING count(s.amount_paid) = 2
