SELECT 'not_null_violations' AS report_name, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'primary_key_violations' AS report_name, count(*) AS row_count FROM (
SELECT 'customer_dim' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM customer_dim GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_category' AS table_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count FROM product_category GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_dim' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM product_dim GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'complaints' AS table_name, CAST(complaint_id AS VARCHAR) AS key_value, count(*) AS row_count FROM complaints GROUP BY complaint_id HAVING complaint_id IS NULL OR count(*) > 1
)
UNION ALL
SELECT 'foreign_key_orphans' AS report_name, count(*) AS row_count FROM (
SELECT 'product_sales_fact.customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim y WHERE y.customer_id = x.customer_id) GROUP BY x.customer_id
UNION ALL
SELECT 'product_sales_fact.product_id' AS child_column, CAST(x.product_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim y WHERE y.product_id = x.product_id) GROUP BY x.product_id
UNION ALL
SELECT 'product_sales_fact.complaint_id' AS child_column, CAST(x.complaint_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_sales_fact x WHERE x.complaint_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM complaints y WHERE y.complaint_id = x.complaint_id) GROUP BY x.complaint_id
UNION ALL
SELECT 'product_dim.category_id' AS child_column, CAST(x.category_id AS VARCHAR) AS key_value, count(*) AS child_rows FROM product_dim x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category y WHERE y.category_id = x.category_id) GROUP BY x.category_id
)
UNION ALL
SELECT 'over_length_values' AS report_name, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'oldest_customers' AS report_name, count(*) AS row_count FROM (
SELECT customer_id, customer_name, customer_since
FROM (SELECT DISTINCT * FROM customer_dim) c
ORDER BY customer_since ASC NULLS FIRST, customer_id
LIMIT 5
)
UNION ALL
SELECT 'top_customers' AS report_name, count(*) AS row_count FROM (
SELECT c.customer_id, c.customer_name, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY total_purchase DESC NULLS LAST, c.customer_name COLLATE C, c.customer_id
LIMIT 5
)
UNION ALL
SELECT 'repeat_buyers' AS report_name, count(*) AS row_count FROM (
SELECT s.cust_usage, c.customer_name, count(s.amount_paid) AS purchase_activity
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY s.cust_usage, c.customer_name
HAVING count(s.amount_paid) = 2
)
UNION ALL
SELECT 'aged_stock_by_category' AS report_name, count(*) AS row_count FROM (
SELECT pc.category_name, count(*) AS product_count, CAST(sum(p.price) AS BIGINT) AS stock_price
FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id
WHERE (current_date - p.in_inventory) > 300
GROUP BY 1
)
UNION ALL
SELECT 'aged_stock_by_policy' AS report_name, count(*) AS row_count FROM (
SELECT pc.category_name, p.return_or_exchange, count(*) AS product_count, CAST(sum(p.price) AS BIGINT) AS stock_price
FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id
WHERE (current_date - p.in_inventory) > 300
GROUP BY 1, 2
)
UNION ALL
SELECT 'monthly_category_demand' AS report_name, count(*) AS row_count FROM (
SELECT CAST(month(s.purchase_date) AS INTEGER) AS purchase_month, s.cust_usage, pc.category_name, count(*) AS purchase_frequency
FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
JOIN product_category pc ON p.category_id = pc.category_id
GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'complaints_by_category' AS report_name, count(*) AS row_count FROM (
WITH pairs AS (
  SELECT pc.category_name, c.resolved
  FROM product_sales_fact s JOIN complaints c ON s.complaint_id = c.complaint_id
  JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id)
SELECT category_name,
  CASE WHEN lower(resolved) = 'resolved' THEN 'Resolved' WHEN lower(resolved) = 'not resolved' THEN 'Not Resolved' ELSE resolved END AS resolved,
  count(*) AS complaint_count
FROM pairs GROUP BY 1, 2
)
UNION ALL
SELECT 'complaints_by_type' AS report_name, count(*) AS row_count FROM (
SELECT complaint_name, count(*) AS complaint_count FROM complaints GROUP BY 1
)
UNION ALL
SELECT 'complaint_resolution_rate' AS report_name, count(*) AS row_count FROM (
WITH pairs AS (
  SELECT pc.category_name, c.resolved
  FROM product_sales_fact s JOIN complaints c ON s.complaint_id = c.complaint_id
  JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id), agg AS (
  SELECT category_name, sum(CASE WHEN lower(resolved) = 'resolved' THEN 1 ELSE 0 END) AS r, count(*) AS n FROM pairs GROUP BY 1)
SELECT category_name,
  CAST(round(CAST(r AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 4) AS DOUBLE) AS fraction_resolved,
  CAST(round(CAST(n - r AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 4) AS DOUBLE) AS fraction_not_resolved
FROM agg
)
UNION ALL
SELECT 'customer_rank_by_amount' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT c.customer_name, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_purchase DESC NULLS LAST, customer_name COLLATE C) AS INTEGER) AS purchase_rank,
       customer_name, total_purchase
FROM t
)
UNION ALL
SELECT 'customer_rank_by_quantity' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT c.customer_name, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, customer_name COLLATE C) AS INTEGER) AS purchase_rank,
       customer_name, total_quantity
FROM t
)
UNION ALL
SELECT 'priciest_sold_per_category' AS report_name, count(*) AS row_count FROM (
WITH sold AS (
  SELECT s.product_id, p.product_name, p.price, pc.category_name
  FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
  JOIN product_category pc ON p.category_id = pc.category_id),
top AS (SELECT category_name, max(price) AS price FROM sold GROUP BY 1)
SELECT 1 AS rank, sold.category_name, sold.product_name, sold.price
FROM sold JOIN top ON sold.category_name = top.category_name AND sold.price = top.price
)
UNION ALL
SELECT 'oldest_stock_per_category' AS report_name, count(*) AS row_count FROM (
WITH p AS (
  SELECT pc.category_name, p.product_name, CAST(current_date - p.in_inventory AS INTEGER) AS days_elapsed
  FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id)
SELECT 1 AS rank, category_name, product_name, days_elapsed FROM p
WHERE days_elapsed = (SELECT max(days_elapsed) FROM p p2 WHERE p2.category_name = p.category_name)
)
UNION ALL
SELECT 'open_complaint_ageing' AS report_name, count(*) AS row_count FROM (
WITH o AS (
  SELECT complaint_name, complaint_id, CAST(current_date - complaint_date AS INTEGER) AS days_elapsed
  FROM complaints WHERE lower(resolved) = 'not resolved')
SELECT CAST(dense_rank() OVER (PARTITION BY complaint_name ORDER BY days_elapsed DESC) AS INTEGER) AS rank,
       complaint_name, complaint_id, days_elapsed
FROM o
)
UNION ALL
SELECT 'weekly_sales_change' AS report_name, count(*) AS row_count FROM (
WITH w AS (SELECT CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount FROM product_sales_fact GROUP BY 1)
SELECT purchase_week, total_amount, lag(total_amount) OVER (ORDER BY purchase_week) AS total_amount_last_week,
       total_amount - lag(total_amount) OVER (ORDER BY purchase_week) AS change_in_sales
FROM w
)
UNION ALL
SELECT 'weekly_customer_change' AS report_name, count(*) AS row_count FROM (
WITH w AS (SELECT CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week, count(*) AS customer_count FROM product_sales_fact GROUP BY 1)
SELECT purchase_week, customer_count, lag(customer_count) OVER (ORDER BY purchase_week) AS customer_count_last_week,
       customer_count - lag(customer_count) OVER (ORDER BY purchase_week) AS change_in_customers
FROM w
)
UNION ALL
SELECT 'customer_dense_rank' AS report_name, count(*) AS row_count FROM (
WITH t AS (SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase FROM product_sales_fact GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS INTEGER) AS rank, customer_id, total_purchase FROM t
)
UNION ALL
SELECT 'customer_ages' AS report_name, count(*) AS row_count FROM (
SELECT customer_id, CAST(year(current_date) - year(birthdate) AS INTEGER) AS age FROM (SELECT DISTINCT * FROM customer_dim) c
)
UNION ALL
SELECT 'customer_addresses' AS report_name, count(*) AS row_count FROM (
SELECT customer_id, concat_ws(', ', address, city, state, CAST(pincode AS VARCHAR)) AS full_address FROM (SELECT DISTINCT * FROM customer_dim) c
)
UNION ALL
SELECT 'age_group_sales' AS report_name, count(*) AS row_count FROM (
SELECT s.cust_usage, CASE WHEN (year(current_date) - year(c.birthdate)) BETWEEN 10 AND 19 THEN '10-19' WHEN (year(current_date) - year(c.birthdate)) BETWEEN 20 AND 30 THEN '20-30'
    WHEN (year(current_date) - year(c.birthdate)) BETWEEN 31 AND 60 THEN '30-60' WHEN (year(current_date) - year(c.birthdate)) > 60 THEN '>60' END AS age_segment, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY 1, 2
)
UNION ALL
SELECT 'bulk_order_messages' AS report_name, count(*) AS row_count FROM (
SELECT '“Sorry, the order delivery to your ' || concat_ws(', ', c.address, c.city, c.state, CAST(c.pincode AS VARCHAR))
  || ' is delayed by 2 days. Its expected' || chr(10) || 'to arrive on ' || strftime(current_date + 2, '%Y-%m-%d') || '”' AS message
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
WHERE (CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END) > 10
)
UNION ALL
SELECT 'delay_image' AS report_name, count(*) AS row_count FROM (
WITH x AS (
  SELECT c.customer_id, CASE WHEN (year(current_date) - year(c.birthdate)) BETWEEN 10 AND 19 THEN '10-19' WHEN (year(current_date) - year(c.birthdate)) BETWEEN 20 AND 30 THEN '20-30'
    WHEN (year(current_date) - year(c.birthdate)) BETWEEN 31 AND 60 THEN '30-60' WHEN (year(current_date) - year(c.birthdate)) > 60 THEN '>60' END AS age_segment
  FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id)
SELECT customer_id, age_segment,
  CASE age_segment WHEN '10-19' THEN 'Puppy' WHEN '20-30' THEN 'a warehouse person with loading box'
    WHEN '30-60' THEN 'a moving truck' WHEN '>60' THEN 'Puppy' END AS image
FROM x
)
UNION ALL
SELECT 'coupon_messages' AS report_name, count(*) AS row_count FROM (
SELECT 'Congratulations ' || c.customer_name
  || '! You are eligible for a coupon of 75% off upto 5000 INR to be redeemed till '
  || strftime(current_date + 30, '%B %d %Y') || '. You can find that in your email.' AS message
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY s.cust_usage, c.customer_name
HAVING count(s.amount_paid) = 2
)
UNION ALL
SELECT 'spend_segments' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact WHERE cust_usage = 'Household' GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM t),
seg AS (
  SELECT customer_id, total_purchase, total_quantity,
    CASE WHEN n > 1 THEN CAST(100 * (rk - 1) AS DOUBLE) / (n - 1) ELSE 0.0 END AS rank_pct
  FROM r),
labelled AS (
  SELECT *, CASE WHEN rank_pct > 75 THEN 'highPurchase' WHEN rank_pct >= 25 THEN 'mediumPurchase' ELSE 'lowPurchase' END AS purchase_segment
  FROM seg)
SELECT customer_id, total_purchase, rank_pct, purchase_segment FROM labelled
)
UNION ALL
SELECT 'segment_customer_count' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact WHERE cust_usage = 'Household' GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM t),
seg AS (
  SELECT customer_id, total_purchase, total_quantity,
    CASE WHEN n > 1 THEN CAST(100 * (rk - 1) AS DOUBLE) / (n - 1) ELSE 0.0 END AS rank_pct
  FROM r),
labelled AS (
  SELECT *, CASE WHEN rank_pct > 75 THEN 'highPurchase' WHEN rank_pct >= 25 THEN 'mediumPurchase' ELSE 'lowPurchase' END AS purchase_segment
  FROM seg)
SELECT purchase_segment, count(*) AS customer_count FROM labelled GROUP BY 1
)
UNION ALL
SELECT 'segment_quantity' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact WHERE cust_usage = 'Household' GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM t),
seg AS (
  SELECT customer_id, total_purchase, total_quantity,
    CASE WHEN n > 1 THEN CAST(100 * (rk - 1) AS DOUBLE) / (n - 1) ELSE 0.0 END AS rank_pct
  FROM r),
labelled AS (
  SELECT *, CASE WHEN rank_pct > 75 THEN 'highPurchase' WHEN rank_pct >= 25 THEN 'mediumPurchase' ELSE 'lowPurchase' END AS purchase_segment
  FROM seg)
SELECT purchase_segment, sum(total_quantity) AS total_quantity FROM labelled GROUP BY 1
)
UNION ALL
SELECT 'segment_amount' AS report_name, count(*) AS row_count FROM (
WITH t AS (
  SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact WHERE cust_usage = 'Household' GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM t),
seg AS (
  SELECT customer_id, total_purchase, total_quantity,
    CASE WHEN n > 1 THEN CAST(100 * (rk - 1) AS DOUBLE) / (n - 1) ELSE 0.0 END AS rank_pct
  FROM r),
labelled AS (
  SELECT *, CASE WHEN rank_pct > 75 THEN 'highPurchase' WHEN rank_pct >= 25 THEN 'mediumPurchase' ELSE 'lowPurchase' END AS purchase_segment
  FROM seg)
SELECT purchase_segment, CAST(sum(total_purchase) AS BIGINT) AS total_purchase FROM labelled GROUP BY 1
)
