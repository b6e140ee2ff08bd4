SELECT complaint_name, count(*) AS complaint_count FROM complaints GROUP BY 1
