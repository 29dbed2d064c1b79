-- Problems that would stop generation, for every spec.
SELECT spec_name, table_name, field_name, 'unknown_type' AS problem FROM field_specs
WHERE field_type IS NULL OR field_type NOT IN ('identity', 'number', 'string', 'date', 'phone', 'email')
UNION
SELECT f.spec_name, f.table_name, f.field_name, 'unknown_parent' FROM field_specs f
WHERE f.ref IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM field_specs p WHERE p.spec_name = f.spec_name
    AND p.table_name = split_part(f.ref, '/', 1) AND p.table_pos < f.table_pos)
UNION
SELECT spec_name, table_name, field_name, 'bad_range' FROM field_specs
WHERE field_type IN ('number', 'date') AND CASE
  WHEN value_range IS NULL THEN field_type = 'date'
  WHEN NOT regexp_full_match(value_range, '[0-9]+-([0-9]+|NOW)') THEN true
  WHEN split_part(value_range, '-', 2) = 'NOW' THEN field_type <> 'date'
  ELSE CAST(split_part(value_range, '-', 1) AS DECIMAL(38,0)) > CAST(split_part(value_range, '-', 2) AS DECIMAL(38,0)) END
