WITH l AS (
  SELECT c.complaint_name, CAST(c.complaint_date - s.purchase_date AS INTEGER) AS lag
  FROM product_sales_fact s JOIN complaints c ON s.complaint_id = c.complaint_id)
SELECT complaint_name, count(*) AS pairs, min(lag) AS min_lag_days, max(lag) AS max_lag_days, avg(lag) AS mean_lag_days
FROM l GROUP BY 1
