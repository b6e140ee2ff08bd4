SELECT purchase_date, cust_usage, count(*) AS purchases, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact
WHERE loaded_at < CAST(purchase_date + 8 AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1, 2
