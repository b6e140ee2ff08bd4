WITH w AS (SELECT CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount FROM product_sales_fact GROUP BY 1)
SELECT purchase_week, total_amount, lag(total_amount) OVER (ORDER BY purchase_week) AS total_amount_last_week,
       total_amount - lag(total_amount) OVER (ORDER BY purchase_week) AS change_in_sales
FROM w
