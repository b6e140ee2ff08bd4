WITH totals AS (
    SELECT p.product_id, p.product_name, coalesce(sum(round(s.amount_paid)::BIGINT), 0)::BIGINT AS total_amount
    FROM product_dim p LEFT JOIN product_sales_fact s ON s.product_id = p.product_id
    GROUP BY p.product_id, p.product_name
), shares AS (
    SELECT t.*,
           (SELECT coalesce(sum(total_amount), 0) FROM totals WHERE total_amount > 0) AS revenue,
           coalesce(sum(greatest(total_amount, 0)) OVER (
               ORDER BY total_amount DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS before
    FROM totals t
)
SELECT product_id, product_name, total_amount,
       CASE WHEN total_amount > 0 THEN before::DOUBLE / revenue::DOUBLE ELSE 1.0 END AS share_before,
       CASE WHEN total_amount <= 0 THEN 'C' WHEN before * 100 < revenue * 80 THEN 'A'
            WHEN before * 100 < revenue * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
