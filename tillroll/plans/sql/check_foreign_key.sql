SELECT 'product_sales_fact.customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim y WHERE y.customer_id = x.customer_id) GROUP BY x.customer_id
UNION ALL
SELECT 'product_sales_fact.product_id' AS child_column, CAST(x.product_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim y WHERE y.product_id = x.product_id) GROUP BY x.product_id
UNION ALL
SELECT 'product_sales_fact.complaint_id' AS child_column, CAST(x.complaint_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.complaint_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM complaints y WHERE y.complaint_id = x.complaint_id) GROUP BY x.complaint_id
UNION ALL
SELECT 'product_dim.category_id' AS child_column, CAST(x.category_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_dim x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category y WHERE y.category_id = x.category_id) GROUP BY x.category_id
