SELECT product_id, customer_id,
       CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
       CAST(round(amount_paid) AS BIGINT) AS amount_paid, purchase_date, complaint_id, cust_usage, loaded_at
FROM product_sales_fact
