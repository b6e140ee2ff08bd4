SELECT product_id, customer_id, purchase_date, purchase_date + 30 AS valid_until FROM product_sales_fact
