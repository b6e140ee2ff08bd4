SELECT customer_id, count(*) AS purchases FROM product_sales_fact GROUP BY 1 HAVING count(*) = 2
