WITH types AS (
    SELECT complaint_name, count(*) AS type_complaints FROM complaints GROUP BY complaint_name
), contacts AS (
    SELECT complaint_id, list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids
    FROM product_sales_fact WHERE complaint_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY complaint_id
)
SELECT row_number() OVER (ORDER BY t.type_complaints DESC, c.complaint_name, c.complaint_date, c.complaint_id) AS queue_position,
       c.complaint_id, c.complaint_name, c.complaint_date, t.type_complaints,
       coalesce(k.customer_ids, []::BIGINT[]) AS customer_ids
FROM complaints c
JOIN types t ON t.complaint_name = c.complaint_name
LEFT JOIN contacts k ON k.complaint_id = c.complaint_id
WHERE lower(c.resolved) = 'not resolved'
