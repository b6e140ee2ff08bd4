SELECT s.customer_id, s.product_id, CAST(round(amount_paid) AS BIGINT) AS amount_paid, s.purchase_date, c.customer_name, c.city
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
