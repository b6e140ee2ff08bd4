SELECT 'product_category' AS table_name, 4 AS columns, count(*) AS rows FROM product_category
UNION ALL SELECT 'customer_dim', 11, count(DISTINCT customer_id) FROM customer_dim
UNION ALL SELECT 'product_dim', 8, count(*) FROM product_dim
UNION ALL SELECT 'complaints', 6, count(*) FROM complaints
UNION ALL SELECT 'product_sales_fact', 8, count(*) FROM product_sales_fact
