-- Payment totals, invalid payments and unfair state per policy id.
WITH pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
t AS (SELECT policyid, count(*) AS total,
             count(*) FILTER (WHERE NOT contains('"received"', coalesce(status, ''))) AS invalid
      FROM pay GROUP BY policyid)
SELECT policyid, total, invalid, CASE WHEN invalid >= 1 AND floor(total / invalid) >= 2 THEN 'unfair' END AS payment_state
FROM t
