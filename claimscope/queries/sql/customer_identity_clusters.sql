-- Customer ids connected through a shared usable email or phone, clusters of two or more.
WITH RECURSIVE c AS (
  SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
edges AS (
  SELECT DISTINCT customerid, 'e:' || lower(trim(emailid)) AS contact FROM c
  WHERE regexp_full_match(lower(trim(emailid)), '.+@.+')
  UNION
  SELECT DISTINCT customerid, 'p:' || trim(phonenos) FROM c
  WHERE regexp_full_match(trim(phonenos), '[0-9]{3}-[0-9]{3}-[0-9]{4}') AND trim(phonenos) <> '000-000-0000'),
star AS (
  SELECT customerid AS a, min(customerid) OVER (PARTITION BY contact) AS b FROM edges),
links AS (SELECT a, b FROM star UNION SELECT b, a FROM star),
reach(src, dst) AS (
  SELECT a, b FROM links
  UNION
  SELECT reach.src, links.b FROM reach JOIN links ON links.a = reach.dst),
comp AS (SELECT src AS customerid, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT customerid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp QUALIFY count(*) OVER (PARTITION BY cluster_id) >= 2
