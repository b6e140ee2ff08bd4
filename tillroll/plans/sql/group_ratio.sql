SELECT complaint_name, CAST(round(CAST(sum(CASE WHEN lower(resolved) = 'resolved' THEN 1 ELSE 0 END) AS DECIMAL(38,0))
  / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) AS resolved_share
FROM complaints GROUP BY 1
