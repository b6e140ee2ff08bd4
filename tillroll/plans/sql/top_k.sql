SELECT product_id, product_name, price FROM product_dim ORDER BY price DESC, product_id LIMIT 5
