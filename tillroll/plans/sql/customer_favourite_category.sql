WITH c AS (
  SELECT s.customer_id, pc.category_name, count(*) AS purchases
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id GROUP BY 1, 2)
SELECT customer_id, category_name, purchases FROM c
WHERE purchases = (SELECT max(purchases) FROM c c2 WHERE c2.customer_id = c.customer_id)
