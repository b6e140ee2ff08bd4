WITH p AS (
  SELECT pc.category_name, p.product_name, CAST(current_date - p.in_inventory AS INTEGER) AS days_elapsed
  FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id)
SELECT 1 AS rank, category_name, product_name, days_elapsed FROM p
WHERE days_elapsed = (SELECT max(days_elapsed) FROM p p2 WHERE p2.category_name = p.category_name)
