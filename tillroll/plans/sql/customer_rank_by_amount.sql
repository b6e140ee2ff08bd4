WITH t AS (
  SELECT c.customer_name, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_purchase DESC NULLS LAST, customer_name COLLATE C) AS INTEGER) AS purchase_rank,
       customer_name, total_purchase
FROM t
