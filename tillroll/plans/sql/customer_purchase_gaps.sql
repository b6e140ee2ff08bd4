WITH days AS (
  SELECT DISTINCT customer_id, purchase_date FROM product_sales_fact),
gaps AS (
  SELECT customer_id, purchase_date,
         purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS gap
  FROM days)
SELECT customer_id, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       max(purchase_date) AS last_purchase, CAST(current_date - max(purchase_date) AS INTEGER) AS days_since_last
FROM gaps GROUP BY customer_id
