-- Generated tables: row count and field names in order.
WITH s AS (SELECT * FROM field_specs WHERE spec_name = 'insurance'),
t AS (SELECT table_name, any_value(records) AS records, any_value(table_pos) AS table_pos,
        coalesce(arg_max(CAST(split_part(ref, '/', 2) AS BIGINT), field_pos)
                 FILTER (WHERE field_type = 'identity' AND ref IS NOT NULL), 1) AS fan
      FROM s GROUP BY table_name),
rows AS (SELECT table_name, unnest(generate_series(1, records * fan)) AS seq FROM t)
SELECT t.table_name, t.records * t.fan AS row_count, (SELECT list(field_name ORDER BY field_pos) FROM s WHERE s.table_name = t.table_name) AS column_names FROM t
