SELECT '“Sorry, the order delivery to your ' || concat_ws(', ', c.address, c.city, c.state, CAST(c.pincode AS VARCHAR))
  || ' is delayed by 2 days. Its expected' || chr(10) || 'to arrive on ' || strftime(current_date + 2, '%Y-%m-%d') || '”' AS message
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
WHERE (CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END) > 10
