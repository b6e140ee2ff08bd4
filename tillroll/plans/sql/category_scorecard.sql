WITH pcount AS (SELECT category_id, count(*) AS product_count FROM product_dim GROUP BY 1),
s AS (
  SELECT p.category_id, count(*) AS sales_rows, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity,
         count(complaint_id) AS complaint_rows
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id GROUP BY 1)
SELECT pc.category_id, pc.category_name, coalesce(pcount.product_count, 0) AS product_count,
       coalesce(s.sales_rows, 0) AS sales_rows, s.total_amount, s.total_quantity, coalesce(s.complaint_rows, 0) AS complaint_rows
FROM product_category pc LEFT JOIN pcount ON pc.category_id = pcount.category_id
LEFT JOIN s ON pc.category_id = s.category_id
