WITH RECURSIVE people AS (
    SELECT DISTINCT * FROM customer_dim
), keys AS (
    SELECT customer_id, 'e' || lower(trim(email, ' ')) AS key FROM people WHERE email IS NOT NULL
    UNION SELECT customer_id, 'p' || birthdate::VARCHAR || customer_name FROM people WHERE birthdate IS NOT NULL AND customer_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b ON a.key = b.key
), reach AS (
    SELECT customer_id AS a, customer_id AS b FROM people
    UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), groups AS (
    SELECT a AS old_id, min(b) AS master FROM reach GROUP BY a
), sold AS (
    SELECT g.master, count(*) AS purchases FROM product_sales_fact s JOIN groups g ON g.old_id = s.customer_id GROUP BY g.master
), merged AS (
    SELECT g.master AS customer_id,
           arg_min(customer_name, customer_id) AS customer_name,
           arg_min(email, customer_id) AS email,
           arg_min(birthdate, customer_id) AS birthdate,
           arg_min({'a': address, 'c': city, 's': state, 'p': pincode}, customer_id)
               FILTER (WHERE coalesce(address, city, state, pincode::VARCHAR) IS NOT NULL) AS place,
           arg_min(customer_since, customer_id) AS customer_since,
           arg_min(channel, customer_id) AS channel,
           arg_min(reg_date, customer_id) AS reg_date,
           count(*) AS merged_ids
    FROM people p JOIN groups g ON g.old_id = p.customer_id GROUP BY g.master
)
SELECT customer_id, customer_name, email, birthdate, place.a AS address, place.c AS city, place.s AS state,
       place.p AS pincode, customer_since, channel, reg_date, merged_ids, coalesce(purchases, 0) AS purchases
FROM merged LEFT JOIN sold ON sold.master = merged.customer_id
