WITH earned AS (
    SELECT DISTINCT customer_id FROM (
        SELECT customer_id, cust_usage FROM product_sales_fact GROUP BY customer_id, cust_usage HAVING count(amount_paid) = 2)
), likes AS (
    SELECT s.customer_id, g.category_id, g.category_name, count(*) AS n
    FROM product_sales_fact s
    JOIN product_dim p ON p.product_id = s.product_id
    JOIN product_category g ON g.category_id = p.category_id
    GROUP BY ALL
), liked AS (
    SELECT * FROM likes QUALIFY n = max(n) OVER (PARTITION BY customer_id)
), aged AS (
    SELECT category_id, count(*) AS aged_products FROM product_dim
    WHERE current_date - in_inventory > 300 GROUP BY category_id
)
SELECT c.customer_id, c.customer_name, c.email, l.category_id, l.category_name,
       (current_date + 30)::DATE AS valid_until, coalesce(a.aged_products, 0) AS aged_products
FROM (SELECT DISTINCT customer_id, customer_name, email FROM customer_dim) c
JOIN earned USING (customer_id)
JOIN liked l USING (customer_id)
LEFT JOIN aged a ON a.category_id = l.category_id
