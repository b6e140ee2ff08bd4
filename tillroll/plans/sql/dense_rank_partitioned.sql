SELECT category_name, product_id, price,
  CAST(dense_rank() OVER (PARTITION BY category_name ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank FROM (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) x
