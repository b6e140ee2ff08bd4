SELECT product_id, customer_id, loaded_at, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM product_sales_fact
