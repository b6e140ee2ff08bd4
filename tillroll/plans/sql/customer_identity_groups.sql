WITH RECURSIVE c AS (SELECT DISTINCT * FROM customer_dim),
keys AS (
  SELECT customer_id, 'e:' || lower(trim(email)) AS k FROM c WHERE email IS NOT NULL
  UNION ALL
  SELECT customer_id, 'p:' || CAST(birthdate AS VARCHAR) || ':' || customer_name FROM c
  WHERE customer_name IS NOT NULL AND birthdate IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
  SELECT DISTINCT customer_id, customer_id FROM c
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
g AS (SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
