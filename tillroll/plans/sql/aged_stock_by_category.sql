SELECT pc.category_name, count(*) AS product_count, CAST(sum(p.price) AS BIGINT) AS stock_price
FROM product_dim p JOIN product_category pc ON p.category_id = pc.category_id
WHERE (current_date - p.in_inventory) > 300
GROUP BY 1
