SELECT DISTINCT purchase_date, CAST(strftime(purchase_date, '%U') AS INTEGER) AS purchase_week FROM product_sales_fact
