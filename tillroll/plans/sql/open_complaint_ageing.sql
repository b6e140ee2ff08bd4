WITH o AS (
  SELECT complaint_name, complaint_id, CAST(current_date - complaint_date AS INTEGER) AS days_elapsed
  FROM complaints WHERE lower(resolved) = 'not resolved')
SELECT CAST(dense_rank() OVER (PARTITION BY complaint_name ORDER BY days_elapsed DESC) AS INTEGER) AS rank,
       complaint_name, complaint_id, days_elapsed
FROM o
