SELECT s.cust_usage, CAST(month(s.purchase_date) AS INTEGER) AS purchase_month, pc.category_name, count(*) AS purchases,
       CAST(sum(CAST(round(s.amount_paid) AS BIGINT)) AS BIGINT) AS total_amount
FROM product_sales_fact s JOIN (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) pc ON s.product_id = pc.product_id GROUP BY 1, 2, 3
