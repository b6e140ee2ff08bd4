SELECT * FROM product_sales_fact
