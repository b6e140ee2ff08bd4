WITH pairs AS (
  SELECT pc.category_name, c.resolved
  FROM product_sales_fact s JOIN complaints c ON s.complaint_id = c.complaint_id
  JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id), agg AS (
  SELECT category_name, sum(CASE WHEN lower(resolved) = 'resolved' THEN 1 ELSE 0 END) AS r, count(*) AS n FROM pairs GROUP BY 1)
SELECT category_name,
  CAST(round(CAST(r AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 4) AS DOUBLE) AS fraction_resolved,
  CAST(round(CAST(n - r AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 4) AS DOUBLE) AS fraction_not_resolved
FROM agg
