SELECT p.category_id, p.product_id, p.product_name, pc.category_name
FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id
