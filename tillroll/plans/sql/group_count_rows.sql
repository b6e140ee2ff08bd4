SELECT cust_usage, count(*) AS purchases FROM product_sales_fact GROUP BY 1
