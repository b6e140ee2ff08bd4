WITH lines AS (
    SELECT product_id, unnest(parts) AS text, generate_subscripts(parts, 1)::INTEGER AS line_number
    FROM (SELECT product_id, regexp_split_to_array(product_description, '\r?\n') AS parts
          FROM product_dim WHERE product_description IS NOT NULL)
)
SELECT product_id, line_number,
       CASE WHEN instr(text, ':') > 0 THEN nullif(trim(left(text, instr(text, ':') - 1), E' \t'), '') END AS spec_name,
       nullif(trim(substr(text, instr(text, ':') + 1), E' \t'), '') AS spec_value
FROM lines WHERE trim(text, E' \t') <> ''
