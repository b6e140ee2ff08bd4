WITH s AS (
    SELECT customer_id, purchase_date AS d, complaint_id, round(amount_paid)::BIGINT AS a FROM product_sales_fact
), cases AS (
    SELECT DISTINCT k.complaint_id, k.complaint_name, k.complaint_date AS c, s.customer_id,
           CASE lower(k.resolved) WHEN 'resolved' THEN 'Resolved' WHEN 'not resolved' THEN 'Not Resolved' ELSE 'Other' END AS outcome
    FROM complaints k JOIN s ON s.complaint_id = k.complaint_id
    WHERE k.complaint_date - 90 >= (SELECT min(d) FROM s) AND k.complaint_date + 90 <= (SELECT max(d) FROM s)
), per_case AS (
    SELECT x.*, count(*) FILTER (s.d < x.c) AS n0, count(*) FILTER (s.d > x.c) AS n1,
           coalesce(sum(a) FILTER (s.d < x.c), 0) AS a0, coalesce(sum(a) FILTER (s.d > x.c), 0) AS a1
    FROM cases x LEFT JOIN s ON s.customer_id = x.customer_id AND s.complaint_id IS DISTINCT FROM x.complaint_id
        AND s.d BETWEEN x.c - 90 AND x.c + 90 AND s.d <> x.c
    GROUP BY ALL
)
SELECT complaint_name, outcome, count(*) AS cases, count(*) FILTER (n0 > 0) AS active_before,
       count(*) FILTER (n1 > 0) AS active_after, sum(a0)::BIGINT AS amount_before, sum(a1)::BIGINT AS amount_after
FROM per_case GROUP BY ALL
