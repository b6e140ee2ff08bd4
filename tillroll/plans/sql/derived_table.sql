SELECT cust_usage, count(*) AS repeat_names FROM (
  SELECT s.cust_usage, c.customer_name, count(s.amount_paid) AS purchase_activity
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
  GROUP BY 1, 2) t
WHERE purchase_activity >= 2 GROUP BY 1
