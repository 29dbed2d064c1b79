-- Coverage of each generated foreign key: child rows, parents used, unresolved.
WITH s AS (SELECT * FROM field_specs WHERE spec_name = 'insurance'),
t AS (SELECT table_name, any_value(records) AS records, any_value(table_pos) AS table_pos,
        coalesce(arg_max(CAST(split_part(ref, '/', 2) AS BIGINT), field_pos)
                 FILTER (WHERE field_type = 'identity' AND ref IS NOT NULL), 1) AS fan
      FROM s GROUP BY table_name),
rows AS (SELECT table_name, unnest(generate_series(1, records * fan)) AS seq FROM t),
fk AS (SELECT s.table_name, s.field_name, split_part(s.ref, '/', 1) AS parent, CAST(split_part(s.ref, '/', 2) AS BIGINT) AS n FROM s WHERE s.field_type = 'identity' AND s.ref IS NOT NULL),
pk AS (SELECT table_name AS parent, records * fan AS parent_rows FROM t)
SELECT fk.table_name, fk.field_name, count(*) AS child_rows, count(DISTINCT least(greatest(CASE WHEN fk.n = 1 THEN rows.seq ELSE round_even(rows.seq / fk.n, 0) END, 1), pk.parent_rows)) AS parents_used, CAST(0 AS BIGINT) AS unresolved FROM fk JOIN rows ON rows.table_name = fk.table_name JOIN pk ON pk.parent = fk.parent GROUP BY ALL
