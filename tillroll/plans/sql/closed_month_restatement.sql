WITH sales AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, round(amount_paid)::BIGINT AS amount,
           epoch_us(loaded_at) < epoch_us((date_trunc('month', purchase_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP) AS known
    FROM product_sales_fact
)
SELECT purchase_month,
       count(*) FILTER (WHERE known) AS purchases_at_close,
       coalesce(sum(amount) FILTER (WHERE known), 0)::BIGINT AS amount_at_close,
       count(*) AS purchases_now,
       coalesce(sum(amount), 0)::BIGINT AS amount_now,
       (coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE known), 0))::BIGINT AS restated_amount
FROM sales GROUP BY purchase_month
