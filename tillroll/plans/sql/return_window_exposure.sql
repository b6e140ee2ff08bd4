WITH s AS (
  SELECT s.purchase_date, pc.return_exchange_days AS w, CAST(round(s.amount_paid) AS BIGINT) AS amount
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id),
days AS (
  SELECT CAST(unnest(generate_series(purchase_date, purchase_date + w, INTERVAL 1 DAY)) AS DATE) AS exposure_date, amount FROM s)
SELECT exposure_date, count(*) AS open_sales, CAST(coalesce(sum(amount), 0) AS BIGINT) AS open_amount
FROM days GROUP BY 1
