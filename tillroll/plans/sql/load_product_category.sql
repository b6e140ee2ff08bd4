SELECT * FROM product_category
