WITH s AS (
  SELECT customer_id, count(*) AS purchases, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase,
         sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity, count(complaint_id) AS complaint_purchases,
         min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
  FROM product_sales_fact GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, coalesce(s.purchases, 0) AS purchases, s.total_purchase,
       s.total_quantity, coalesce(s.complaint_purchases, 0) AS complaint_purchases,
       s.first_purchase, s.last_purchase,
       CAST(year(current_date) - year(c.birthdate) AS INTEGER) AS age,
       concat_ws(', ', c.address, c.city, c.state, CAST(c.pincode AS VARCHAR)) AS full_address
FROM (SELECT DISTINCT * FROM customer_dim) c LEFT JOIN s ON c.customer_id = s.customer_id
