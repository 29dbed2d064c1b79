-- Rows dated by both their own date and their file date, late ones, and the largest lag.
WITH rows AS (
  SELECT 'claims' AS table_name, datetime, source_file FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''
  UNION ALL SELECT 'complaints', datetime, source_file FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''
  UNION ALL SELECT 'payments', datetime, source_file FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
lags AS (
  SELECT table_name,
         CAST(TRY_STRPTIME(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE)
           - CAST(CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NOT NULL THEN TRY_STRPTIME(trim(datetime), '%Y-%m-%d') END AS DATE) AS lag
  FROM rows)
SELECT table_name, count(*) AS dated, count(*) FILTER (WHERE lag > 30) AS late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags WHERE lag IS NOT NULL GROUP BY table_name
