WITH m AS (SELECT CAST(year(purchase_date) AS INTEGER) AS y, CAST(month(purchase_date) AS INTEGER) AS m,
                  CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount FROM product_sales_fact GROUP BY 1, 2)
SELECT y, m, total_amount, lag(total_amount) OVER (ORDER BY y, m) AS previous_amount FROM m
