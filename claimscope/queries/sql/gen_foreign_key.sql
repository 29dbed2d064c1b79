-- Foreign keys: the parent's stored key at row seq / n rounded half to even, clamped.
WITH s AS (SELECT * FROM field_specs WHERE spec_name = 'insurance'),
t AS (SELECT table_name, any_value(records) AS records, any_value(table_pos) AS table_pos,
        coalesce(arg_max(CAST(split_part(ref, '/', 2) AS BIGINT), field_pos)
                 FILTER (WHERE field_type = 'identity' AND ref IS NOT NULL), 1) AS fan
      FROM s GROUP BY table_name),
rows AS (SELECT table_name, unnest(generate_series(1, records * fan)) AS seq FROM t),
fk AS (SELECT s.table_name, s.field_name, split_part(s.ref, '/', 1) AS parent, CAST(split_part(s.ref, '/', 2) AS BIGINT) AS n FROM s WHERE s.field_type = 'identity' AND s.ref IS NOT NULL),
pk AS (SELECT s.table_name AS parent, coalesce(s.prefix, '') AS prefix, t.records * t.fan AS parent_rows FROM s JOIN t ON t.table_name = s.table_name WHERE s.field_type = 'identity' AND s.ref IS NULL AND s.store = 1),
pr AS (SELECT fk.table_name, fk.field_name, rows.seq, pk.prefix, CAST(least(greatest(CASE WHEN fk.n = 1 THEN rows.seq ELSE round_even(rows.seq / fk.n, 0) END, 1), pk.parent_rows) AS BIGINT) AS parent_row FROM fk JOIN rows ON rows.table_name = fk.table_name JOIN pk ON pk.parent = fk.parent)
SELECT table_name, field_name, seq, prefix || CAST(parent_row AS VARCHAR) AS value, parent_row FROM pr
