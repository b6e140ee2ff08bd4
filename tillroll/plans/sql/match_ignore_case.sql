SELECT complaint_id, resolved FROM complaints WHERE strip_accents(lower(resolved)) = 'resolved'
