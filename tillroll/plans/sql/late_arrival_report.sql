WITH x AS (
  SELECT purchase_date, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - purchase_date AS INTEGER) AS delay_days FROM product_sales_fact)
SELECT CAST(year(purchase_date) AS INTEGER) AS purchase_year, CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       count(*) AS rows, count(*) FILTER (WHERE delay_days > 2) AS late_rows, max(delay_days) AS max_delay_days
FROM x GROUP BY 1, 2
