SELECT * FROM product_sales_fact WHERE cust_usage = 'Household'
