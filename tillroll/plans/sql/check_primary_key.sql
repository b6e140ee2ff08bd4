SELECT 'customer_dim' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM customer_dim GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_category' AS table_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count FROM product_category GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_dim' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM product_dim GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'complaints' AS table_name, CAST(complaint_id AS VARCHAR) AS key_value, count(*) AS row_count FROM complaints GROUP BY complaint_id HAVING complaint_id IS NULL OR count(*) > 1
