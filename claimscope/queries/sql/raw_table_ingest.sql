-- Rows read, header, blank, quarantined and kept per raw insurance table.
WITH cls AS (
  SELECT 'customers' AS table_name,
         CASE WHEN customerid IS NOT DISTINCT FROM 'customerid' THEN 'header'
              WHEN coalesce(customerid, '') = '' THEN 'blank'
              WHEN (coalesce(age, '') <> '' AND (NOT regexp_full_match(trim(age), '[+-]?[0-9]+') OR TRY_CAST(trim(age) AS INTEGER) IS NULL))
                OR (coalesce(sizeoffamily, '') <> '' AND (NOT regexp_full_match(trim(sizeoffamily), '[+-]?[0-9]+') OR TRY_CAST(trim(sizeoffamily) AS INTEGER) IS NULL))
              THEN 'quarantined' ELSE 'kept' END AS c
  FROM customers
  UNION ALL
  SELECT 'policies',
         CASE WHEN policyid IS NOT DISTINCT FROM 'policyid' THEN 'header'
              WHEN coalesce(policyid, '') = '' THEN 'blank'
              WHEN (coalesce(premium, '') <> '' AND (NOT regexp_full_match(trim(premium), '[+-]?[0-9]+') OR TRY_CAST(trim(premium) AS BIGINT) IS NULL))
                OR (coalesce(avgclaimamount, '') <> '' AND (NOT regexp_full_match(trim(avgclaimamount), '[+-]?[0-9]+') OR TRY_CAST(trim(avgclaimamount) AS BIGINT) IS NULL))
                OR (coalesce(tenure, '') <> '' AND (NOT regexp_full_match(trim(tenure), '[+-]?[0-9]+') OR TRY_CAST(trim(tenure) AS INTEGER) IS NULL))
                OR (coalesce(date, '') <> '' AND (NOT regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(trim(date), '%Y-%m-%d') IS NULL))
              THEN 'quarantined' ELSE 'kept' END
  FROM policies
  UNION ALL
  SELECT 'claims',
         CASE WHEN claimid IS NOT DISTINCT FROM 'claimid' THEN 'header'
              WHEN coalesce(claimid, '') = '' THEN 'blank'
              WHEN coalesce(datetime, '') <> '' AND (NOT regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NULL)
              THEN 'quarantined' ELSE 'kept' END
  FROM claims
  UNION ALL
  SELECT 'complaints',
         CASE WHEN compliantid IS NOT DISTINCT FROM 'compliantid' THEN 'header'
              WHEN coalesce(compliantid, '') = '' THEN 'blank'
              WHEN coalesce(datetime, '') <> '' AND (NOT regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NULL)
              THEN 'quarantined' ELSE 'kept' END
  FROM complaints
  UNION ALL
  SELECT 'payments',
         CASE WHEN paymentid IS NOT DISTINCT FROM 'paymentid' THEN 'header'
              WHEN coalesce(paymentid, '') = '' THEN 'blank'
              WHEN coalesce(datetime, '') <> '' AND (NOT regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NULL)
              THEN 'quarantined' ELSE 'kept' END
  FROM payments)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE c = 'header') AS header_rows,
       count(*) FILTER (WHERE c = 'blank') AS blank_rows,
       count(*) FILTER (WHERE c = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE c = 'kept') AS kept
FROM cls GROUP BY table_name
