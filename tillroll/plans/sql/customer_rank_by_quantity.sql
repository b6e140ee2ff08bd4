WITH t AS (
  SELECT c.customer_name, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, customer_name COLLATE C) AS INTEGER) AS purchase_rank,
       customer_name, total_quantity
FROM t
