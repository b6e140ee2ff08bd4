WITH feed AS (
    SELECT purchase_date, cust_usage, round(amount_paid)::BIGINT AS amount, epoch_us(loaded_at) AS loaded,
           epoch_us((purchase_date + 8)::TIMESTAMP) AS closes
    FROM sales_feed
)
SELECT purchase_date, cust_usage, count(*) AS purchases, sum(amount)::BIGINT AS total_amount
FROM feed
WHERE loaded < closes AND closes <= (SELECT max(loaded) FROM feed)
GROUP BY purchase_date, cust_usage
