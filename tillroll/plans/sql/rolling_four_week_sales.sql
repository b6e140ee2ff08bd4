WITH d AS (SELECT purchase_date, CAST(coalesce(sum(CAST(round(amount_paid) AS BIGINT)), 0) AS BIGINT) AS day_amount FROM product_sales_fact GROUP BY 1)
SELECT d.purchase_date, d.day_amount,
  (SELECT CAST(sum(e.day_amount) AS BIGINT) FROM d e WHERE e.purchase_date BETWEEN d.purchase_date - 27 AND d.purchase_date) AS trailing_28d_amount
FROM d
