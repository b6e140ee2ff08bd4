SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase FROM product_sales_fact GROUP BY 1
