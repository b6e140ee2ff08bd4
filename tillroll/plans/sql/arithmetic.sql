SELECT product_id, customer_id,
  CASE WHEN (CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END) = 0 THEN NULL ELSE CAST(round(amount_paid) AS BIGINT) / (CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END) END AS unit_amount,
  CAST(round(amount_paid) AS BIGINT) - 100 AS after_voucher
FROM product_sales_fact
