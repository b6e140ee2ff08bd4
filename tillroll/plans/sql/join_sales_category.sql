SELECT s.product_id, s.purchase_date, s.cust_usage, pc.category_name
FROM product_sales_fact s JOIN (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) pc ON s.product_id = pc.product_id
