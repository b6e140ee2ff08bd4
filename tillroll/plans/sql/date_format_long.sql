SELECT DISTINCT purchase_date, strftime(purchase_date, '%B %d %Y') AS written FROM product_sales_fact
