SELECT p.product_id, p.product_name, pc.category_name, p.price, CAST(current_date - p.in_inventory AS INTEGER) AS days_elapsed
FROM product_dim p LEFT JOIN product_category pc ON p.category_id = pc.category_id
WHERE (current_date - p.in_inventory) > 300
  AND NOT EXISTS (SELECT 1 FROM product_sales_fact s WHERE s.product_id = p.product_id)
