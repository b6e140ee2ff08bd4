SELECT 'customer_dim' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_rows FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM customer_dim
UNION ALL
SELECT 'product_category' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_rows FROM product_category
UNION ALL
SELECT 'product_category' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS null_rows FROM product_category
UNION ALL
SELECT 'product_category' AS table_name, 'return_exchange_days' AS column_name, count(*) FILTER (WHERE return_exchange_days IS NULL) AS null_rows FROM product_category
UNION ALL
SELECT 'product_dim' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'in_inventory' AS column_name, count(*) FILTER (WHERE in_inventory IS NULL) AS null_rows FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_rows FROM product_dim
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_id' AS column_name, count(*) FILTER (WHERE complaint_id IS NULL) AS null_rows FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_name' AS column_name, count(*) FILTER (WHERE complaint_name IS NULL) AS null_rows FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_date' AS column_name, count(*) FILTER (WHERE complaint_date IS NULL) AS null_rows FROM complaints
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'amount_paid' AS column_name, count(*) FILTER (WHERE amount_paid IS NULL) AS null_rows FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'purchase_date' AS column_name, count(*) FILTER (WHERE purchase_date IS NULL) AS null_rows FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'cust_usage' AS column_name, count(*) FILTER (WHERE cust_usage IS NULL) AS null_rows FROM product_sales_fact
