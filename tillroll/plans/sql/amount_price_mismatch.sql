WITH x AS (
  SELECT s.product_id, s.customer_id, s.purchase_date, CAST(trim(s.quantity) AS DECIMAL(38,8)) AS q,
         CAST(round(amount_paid) AS BIGINT) AS amount_paid, p.price, CAST(coalesce(p.discount, 0) AS DECIMAL(5,4)) AS d
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  WHERE s.amount_paid IS NOT NULL AND regexp_full_match(trim(s.quantity), '[0-9]+(\.[0-9]+)?'))
SELECT product_id, customer_id, purchase_date, CAST(q AS DOUBLE) AS quantity, amount_paid,
       CAST(round(q * CAST(price AS DECIMAL(12,0)) * (1 - d), 0) AS BIGINT) AS expected_amount
FROM x WHERE amount_paid <> CAST(round(q * CAST(price AS DECIMAL(12,0)) * (1 - d), 0) AS BIGINT)
