WITH sold AS (
  SELECT s.product_id, p.product_name, p.price, pc.category_name
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id),
top AS (SELECT category_name, max(price) AS price FROM sold GROUP BY 1)
SELECT 1 AS rank, sold.category_name, sold.product_name, sold.price
FROM sold JOIN top ON sold.category_name = top.category_name AND sold.price = top.price
