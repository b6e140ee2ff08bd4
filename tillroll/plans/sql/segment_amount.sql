WITH t AS (
  SELECT customer_id, CAST(sum(CAST(round(amount_paid) AS BIGINT)) AS BIGINT) AS total_purchase, sum((CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END)) AS total_quantity
  FROM product_sales_fact WHERE cust_usage = 'Household' GROUP BY 1),
r AS (
  SELECT *, rank() OVER (ORDER BY total_purchase DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM t),
seg AS (
  SELECT customer_id, total_purchase, total_quantity,
    CASE WHEN n > 1 THEN CAST(100 * (rk - 1) AS DOUBLE) / (n - 1) ELSE 0.0 END AS rank_pct
  FROM r),
labelled AS (
  SELECT *, CASE WHEN rank_pct > 75 THEN 'highPurchase' WHEN rank_pct >= 25 THEN 'mediumPurchase' ELSE 'lowPurchase' END AS purchase_segment
  FROM seg)
SELECT purchase_segment, CAST(sum(total_purchase) AS BIGINT) AS total_purchase FROM labelled GROUP BY 1
