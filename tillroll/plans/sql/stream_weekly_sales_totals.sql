SELECT CAST(year(purchase_date) AS INTEGER) AS purchase_year, CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week,
       count(*) AS purchases, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact GROUP BY 1, 2
