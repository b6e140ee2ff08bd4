WITH sales AS (
    SELECT year(s.purchase_date)::INTEGER AS purchase_year, g.category_name, c.state, s.cust_usage, s.customer_id,
           round(s.amount_paid)::BIGINT AS amount
    FROM product_sales_fact s
    LEFT JOIN product_dim p ON p.product_id = s.product_id
    LEFT JOIN product_category g ON g.category_id = p.category_id
    LEFT JOIN (SELECT DISTINCT customer_id, state FROM customer_dim) c ON c.customer_id = s.customer_id
)
SELECT concat_ws(',',
           CASE WHEN grouping(purchase_year) = 0 THEN 'purchase_year' END,
           CASE WHEN grouping(category_name) = 0 THEN 'category_name' END,
           CASE WHEN grouping(state) = 0 THEN 'state' END,
           CASE WHEN grouping(cust_usage) = 0 THEN 'cust_usage' END) AS grouped_by,
       purchase_year, category_name, state, cust_usage,
       count(*) AS purchases, count(DISTINCT customer_id) AS buyers, sum(amount)::BIGINT AS total_amount
FROM sales
GROUP BY CUBE (purchase_year, category_name, state, cust_usage)
HAVING count(*) > 0
