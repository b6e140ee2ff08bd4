WITH pairs AS (
  SELECT pc.category_name, c.resolved
  FROM product_sales_fact s JOIN complaints c ON s.complaint_id = c.complaint_id
  JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id)
SELECT category_name,
  CASE WHEN lower(resolved) = 'resolved' THEN 'Resolved' WHEN lower(resolved) = 'not resolved' THEN 'Not Resolved' ELSE resolved END AS resolved,
  count(*) AS complaint_count
FROM pairs GROUP BY 1, 2
