SELECT product_id, customer_id, purchase_date, CAST(current_date - purchase_date AS INTEGER) AS days_ago FROM product_sales_fact
