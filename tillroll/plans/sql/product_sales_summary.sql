WITH s AS (
  SELECT product_id, count(*) AS sales_rows, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount,
         count(complaint_id) AS complaint_rows, min(purchase_date) AS first_sale, max(purchase_date) AS last_sale
  FROM product_sales_fact GROUP BY 1)
SELECT p.product_id, p.product_name, coalesce(s.sales_rows, 0) AS sales_rows, s.total_quantity, s.total_amount,
       coalesce(s.complaint_rows, 0) AS complaint_rows, s.first_sale, s.last_sale
FROM product_dim p LEFT JOIN s ON p.product_id = s.product_id
