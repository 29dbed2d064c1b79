-- Rows, rows with a missing reference and rows with an unknown reference, per table.
WITH c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
refs AS (
  SELECT 'policies' AS table_name, customerid AS ref, customerid IN (SELECT customerid FROM c) AS known FROM p
  UNION ALL SELECT 'claims', policyid, policyid IN (SELECT policyid FROM p) FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''
  UNION ALL SELECT 'complaints', policyid, policyid IN (SELECT policyid FROM p) FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''
  UNION ALL SELECT 'payments', policyid, policyid IN (SELECT policyid FROM p) FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> '')
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE coalesce(ref, '') = '') AS missing_ref,
       count(*) FILTER (WHERE coalesce(ref, '') <> '' AND NOT coalesce(known, false)) AS orphans
FROM refs GROUP BY table_name
