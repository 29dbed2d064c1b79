-- Complaints per valid year and trimmed lower-cased status.
WITH cm AS (SELECT * FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> '')
SELECT CAST(CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NOT NULL THEN year(CAST(TRY_STRPTIME(trim(datetime), '%Y-%m-%d') AS DATE)) END AS INTEGER) AS year,
       lower(trim(status)) AS status, count(*) AS complaints
FROM cm GROUP BY ALL
