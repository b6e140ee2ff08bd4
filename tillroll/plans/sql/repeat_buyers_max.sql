WITH g AS (
  SELECT s.cust_usage, c.customer_name, count(s.amount_paid) AS purchase_activity
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
  GROUP BY s.cust_usage, c.customer_name)
SELECT cust_usage, customer_name, purchase_activity FROM g
WHERE purchase_activity = (SELECT max(purchase_activity) FROM g g2 WHERE g2.cust_usage = g.cust_usage)
