SELECT customer_id, count(amount_paid) AS paid, count((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS measured FROM product_sales_fact GROUP BY 1
