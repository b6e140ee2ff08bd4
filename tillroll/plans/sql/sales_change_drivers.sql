WITH s AS (
    SELECT f.product_id, year(purchase_date)::INTEGER AS y, round(amount_paid)::BIGINT AS a,
           CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.[0-9]+)?') THEN trim(quantity)::DOUBLE END AS q
    FROM product_sales_fact f
), per_product AS (
    SELECT product_id, y, sum(a) FILTER (a IS NOT NULL AND q > 0) AS a, sum(q) FILTER (a IS NOT NULL AND q > 0) AS u,
           coalesce(sum(a) FILTER (q IS NULL OR q <= 0), 0) AS o
    FROM s GROUP BY ALL
), years AS (
    SELECT DISTINCT y FROM s WHERE y - 1 IN (SELECT y FROM s)
), x AS (
    SELECT years.y, p.product_id, n.a AS a1, n.u AS u1, coalesce(n.o, 0) AS o1, b.a AS a0, b.u AS u0, coalesce(b.o, 0) AS o0
    FROM years CROSS JOIN (SELECT DISTINCT product_id FROM s) p
    LEFT JOIN per_product n ON n.product_id = p.product_id AND n.y = years.y
    LEFT JOIN per_product b ON b.product_id = p.product_id AND b.y = years.y - 1
    WHERE n.product_id IS NOT NULL OR b.product_id IS NOT NULL
)
SELECT x.y AS purchase_year, c.category_id, c.category_name,
       coalesce(sum((u1 - u0) * a0 / u0), 0)::DOUBLE AS volume_effect,
       coalesce(sum(a1 - u1 * a0 / u0), 0)::DOUBLE AS price_effect,
       coalesce(sum(a1) FILTER (a0 IS NULL), 0)::BIGINT AS new_products,
       coalesce(-sum(a0) FILTER (a1 IS NULL), 0)::BIGINT AS dropped_products,
       sum(o1 - o0)::BIGINT AS other_change,
       sum(coalesce(a1, 0) + o1 - coalesce(a0, 0) - o0)::BIGINT AS total_change
FROM x LEFT JOIN product_dim p ON p.product_id = x.product_id LEFT JOIN product_category c ON c.category_id = p.category_id
GROUP BY ALL
