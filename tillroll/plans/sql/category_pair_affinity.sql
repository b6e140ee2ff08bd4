WITH b AS (
  SELECT DISTINCT s.customer_id, pc.category_name
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id)
SELECT x.category_name AS category_a, y.category_name AS category_b, count(*) AS buyers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category_name COLLATE C < y.category_name COLLATE C
GROUP BY 1, 2
