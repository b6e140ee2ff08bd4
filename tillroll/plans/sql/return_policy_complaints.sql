WITH agg AS (
  SELECT p.return_or_exchange, count(*) AS sales_rows, count(s.complaint_id) AS complaint_rows
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id GROUP BY 1)
SELECT return_or_exchange, sales_rows, complaint_rows,
  CAST(round(CAST(complaint_rows AS DECIMAL(38,0)) / CAST(sales_rows AS DECIMAL(38,0)), 4) AS DOUBLE) AS complaint_share
FROM agg
