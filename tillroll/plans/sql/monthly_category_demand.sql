SELECT CAST(month(s.purchase_date) AS INTEGER) AS purchase_month, s.cust_usage, pc.category_name, count(*) AS purchase_frequency
FROM product_sales_fact s JOIN product_dim p ON s.product_id = p.product_id
JOIN product_category pc ON p.category_id = pc.category_id
GROUP BY 1, 2, 3
