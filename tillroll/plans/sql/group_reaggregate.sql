SELECT purchases, count(*) AS customers FROM (SELECT customer_id, count(*) AS purchases FROM product_sales_fact GROUP BY 1) GROUP BY 1
