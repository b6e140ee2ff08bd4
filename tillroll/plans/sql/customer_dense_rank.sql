WITH t AS (SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase FROM product_sales_fact GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS INTEGER) AS rank, customer_id, total_purchase FROM t
