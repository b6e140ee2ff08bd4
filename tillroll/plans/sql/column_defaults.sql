SELECT product_id, product_name, product_description, price,
       CAST(coalesce(discount, 0) AS DECIMAL(5,4)) AS discount, in_inventory, category_id, return_or_exchange
FROM product_dim
