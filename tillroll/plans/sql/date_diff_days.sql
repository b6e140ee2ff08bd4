SELECT product_id, CAST(current_date - in_inventory AS INTEGER) AS days_in_stock FROM product_dim
