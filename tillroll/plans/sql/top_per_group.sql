SELECT category_name, product_id, product_name, price FROM (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) x
WHERE price = (SELECT max(price) FROM (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) y WHERE y.category_name = x.category_name)
