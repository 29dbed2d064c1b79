-- Dense keys of identity fields: prefix followed by the row number.
WITH s AS (SELECT * FROM field_specs WHERE spec_name = 'insurance'),
t AS (SELECT table_name, any_value(records) AS records, any_value(table_pos) AS table_pos,
        coalesce(arg_max(CAST(split_part(ref, '/', 2) AS BIGINT), field_pos)
                 FILTER (WHERE field_type = 'identity' AND ref IS NOT NULL), 1) AS fan
      FROM s GROUP BY table_name),
rows AS (SELECT table_name, unnest(generate_series(1, records * fan)) AS seq FROM t)
SELECT s.table_name, s.field_name, rows.seq, coalesce(s.prefix, '') || CAST(rows.seq AS VARCHAR) AS value FROM s JOIN rows ON rows.table_name = s.table_name WHERE s.field_type = 'identity' AND s.seq = 1 AND s.ref IS NULL
