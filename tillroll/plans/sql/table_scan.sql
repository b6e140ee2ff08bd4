SELECT 'product_category' AS table_name, * FROM product_category
UNION ALL BY NAME
SELECT 'customer_dim' AS table_name, * FROM customer_dim
UNION ALL BY NAME
SELECT 'product_dim' AS table_name, * FROM product_dim
UNION ALL BY NAME
SELECT 'complaints' AS table_name, * FROM complaints
UNION ALL BY NAME
SELECT 'product_sales_fact' AS table_name, * FROM product_sales_fact
