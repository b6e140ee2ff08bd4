SELECT k.complaint_id, k.complaint_name, k.resolved, pc.category_name
FROM complaints k JOIN product_sales_fact s ON s.complaint_id = k.complaint_id JOIN (SELECT p.product_id, p.product_name, p.price, pc.category_name FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id) pc ON s.product_id = pc.product_id
