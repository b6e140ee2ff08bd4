SELECT complaint_id, CASE WHEN lower(resolved) = 'resolved' THEN 'closed' WHEN lower(resolved) = 'not resolved' THEN 'open'
  WHEN resolved IS NOT NULL THEN 'other' END AS status_class FROM complaints
