-- Distinct (policyid, customerid) of policy rows whose customer exists.
WITH c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
cm AS (SELECT * FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''),
pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
pairs AS (SELECT DISTINCT policyid, customerid FROM p WHERE customerid IN (SELECT customerid FROM c))
SELECT policyid, customerid FROM pairs
