SELECT * FROM (
SELECT 'customer_dim' AS table_name, 'customer_name' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(customer_name) > 128) AS violations, CAST(max(length(customer_name)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'email' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(email) > 128) AS violations, CAST(max(length(email)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'address' AS column_name, 256 AS declared_width, count(*) FILTER (WHERE length(address) > 256) AS violations, CAST(max(length(address)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'city' AS column_name, 64 AS declared_width, count(*) FILTER (WHERE length(city) > 64) AS violations, CAST(max(length(city)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'state' AS column_name, 64 AS declared_width, count(*) FILTER (WHERE length(state) > 64) AS violations, CAST(max(length(state)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'channel' AS column_name, 16 AS declared_width, count(*) FILTER (WHERE length(channel) > 16) AS violations, CAST(max(length(channel)) AS INTEGER) AS longest FROM customer_dim
UNION ALL
SELECT 'product_category' AS table_name, 'category_name' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(category_name) > 128) AS violations, CAST(max(length(category_name)) AS INTEGER) AS longest FROM product_category
UNION ALL
SELECT 'product_category' AS table_name, 'category_description' AS column_name, 1024 AS declared_width, count(*) FILTER (WHERE length(category_description) > 1024) AS violations, CAST(max(length(category_description)) AS INTEGER) AS longest FROM product_category
UNION ALL
SELECT 'product_dim' AS table_name, 'product_id' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(product_id) > 128) AS violations, CAST(max(length(product_id)) AS INTEGER) AS longest FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'product_name' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(product_name) > 128) AS violations, CAST(max(length(product_name)) AS INTEGER) AS longest FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'return_or_exchange' AS column_name, 16 AS declared_width, count(*) FILTER (WHERE length(return_or_exchange) > 16) AS violations, CAST(max(length(return_or_exchange)) AS INTEGER) AS longest FROM product_dim
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_id' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(complaint_id) > 128) AS violations, CAST(max(length(complaint_id)) AS INTEGER) AS longest FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_name' AS column_name, 256 AS declared_width, count(*) FILTER (WHERE length(complaint_name) > 256) AS violations, CAST(max(length(complaint_name)) AS INTEGER) AS longest FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'resolved' AS column_name, 16 AS declared_width, count(*) FILTER (WHERE length(resolved) > 16) AS violations, CAST(max(length(resolved)) AS INTEGER) AS longest FROM complaints
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'product_id' AS column_name, 128 AS declared_width, count(*) FILTER (WHERE length(product_id) > 128) AS violations, CAST(max(length(product_id)) AS INTEGER) AS longest FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'complaint_id' AS column_name, 16 AS declared_width, count(*) FILTER (WHERE length(complaint_id) > 16) AS violations, CAST(max(length(complaint_id)) AS INTEGER) AS longest FROM product_sales_fact
UNION ALL
SELECT 'product_sales_fact' AS table_name, 'cust_usage' AS column_name, 16 AS declared_width, count(*) FILTER (WHERE length(cust_usage) > 16) AS violations, CAST(max(length(cust_usage)) AS INTEGER) AS longest FROM product_sales_fact
) WHERE violations > 0
