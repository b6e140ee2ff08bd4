SELECT c.channel, count(DISTINCT s.customer_id) AS buyers, count(*) AS purchases, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY 1
