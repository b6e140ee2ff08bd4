SELECT customer_id, CAST(pincode AS VARCHAR) AS pincode_text, CAST(birthdate AS VARCHAR) AS birthdate_text FROM (SELECT DISTINCT * FROM customer_dim) c
