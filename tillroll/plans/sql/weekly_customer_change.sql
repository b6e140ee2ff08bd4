WITH w AS (SELECT CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week, count(*) AS customer_count FROM product_sales_fact GROUP BY 1)
SELECT purchase_week, customer_count, lag(customer_count) OVER (ORDER BY purchase_week) AS customer_count_last_week,
       customer_count - lag(customer_count) OVER (ORDER BY purchase_week) AS change_in_customers
FROM w
