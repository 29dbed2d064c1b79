-- Claim and complaint counts per customer-matched policy.
WITH c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
cm AS (SELECT * FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''),
pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
pairs AS (SELECT DISTINCT policyid, customerid FROM p WHERE customerid IN (SELECT customerid FROM c)),
clm AS (SELECT pairs.policyid, pairs.customerid, count(*) AS n
             FROM pairs LEFT JOIN cl ON cl.policyid = pairs.policyid GROUP BY 1, 2),
com AS (SELECT pairs.policyid, pairs.customerid, count(*) AS n
        FROM pairs JOIN cm ON cm.policyid = pairs.policyid GROUP BY 1, 2),
tot AS (SELECT policyid, count(*) AS total FROM pay GROUP BY 1),
inv AS (SELECT policyid, count(*) AS k FROM pay
        WHERE NOT contains('"received"', coalesce(status, '')) GROUP BY 1),
unfair AS (SELECT tot.policyid FROM tot JOIN inv ON inv.policyid = tot.policyid
           WHERE floor(total / k) >= 2),
summary AS (SELECT clm.policyid, clm.customerid, CAST(clm.n AS BIGINT) AS claim_count,
                   CAST(com.n AS BIGINT) AS complaint_count,
                   CASE WHEN u.policyid IS NOT NULL THEN 'unfair' END AS payment_state
            FROM clm LEFT JOIN com ON com.policyid = clm.policyid AND com.customerid = clm.customerid
            LEFT JOIN unfair u ON u.policyid = clm.policyid)
SELECT policyid, customerid, claim_count, complaint_count FROM summary
