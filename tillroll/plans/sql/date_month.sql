SELECT CAST(month(purchase_date) AS INTEGER) AS purchase_month, count(*) AS purchases FROM product_sales_fact GROUP BY 1
