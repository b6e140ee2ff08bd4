SELECT c.customer_id, c.customer_name, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY total_purchase DESC NULLS LAST, c.customer_name COLLATE C, c.customer_id
LIMIT 5
