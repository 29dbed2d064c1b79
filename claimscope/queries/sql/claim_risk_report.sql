-- The claim risk report: one row per distinct policy row.
WITH RECURSIVE c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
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
            LEFT JOIN unfair u ON u.policyid = clm.policyid),
terms AS (SELECT DISTINCT policyid, customerid, premium, avgclaimamount, tenure, date,
          CASE WHEN regexp_full_match(trim(avgclaimamount), '[+-]?[0-9]+') THEN TRY_CAST(trim(avgclaimamount) AS BIGINT) END AS amount,
          CASE WHEN regexp_full_match(trim(tenure), '[+-]?[0-9]+') THEN TRY_CAST(trim(tenure) AS INTEGER) END AS ten,
          CASE WHEN regexp_full_match(trim(split_part(date, '-', 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(date, '-', 1)) AS INTEGER) END AS start_year
          FROM p),
sched(amount, ten, start_year, k, v) AS (
  SELECT DISTINCT amount, ten, start_year, 0, amount FROM terms
  WHERE amount IS NOT NULL AND ten > 0 AND start_year IS NOT NULL
  UNION ALL
  SELECT amount, ten, start_year, k + 1, TRY_CAST(trunc(v * CAST(0.25 AS DOUBLE) + v) AS BIGINT)
  FROM sched WHERE k < ten),
vals AS (SELECT amount, ten, start_year,
           coalesce(max(CASE WHEN k >= 1 AND start_year + k = 2024 THEN v END), 0) AS cur,
           max(CASE WHEN k = ten THEN v END) AS mat
         FROM sched GROUP BY 1, 2, 3),
tv AS (SELECT terms.*,
         CASE WHEN terms.amount IS NULL OR terms.ten IS NULL OR terms.start_year IS NULL THEN NULL
              WHEN terms.ten <= 0 THEN 0 ELSE vals.cur END AS cur,
         CASE WHEN terms.amount IS NULL OR terms.ten IS NULL OR terms.start_year IS NULL THEN NULL
              WHEN terms.ten <= 0 THEN 0 ELSE vals.mat END AS mat
       FROM terms LEFT JOIN vals ON vals.amount = terms.amount AND vals.ten = terms.ten
                                AND vals.start_year = terms.start_year),
scored AS (SELECT tv.policyid, s.customerid, s.claim_count, s.complaint_count, s.payment_state, tv.cur, tv.mat, CASE WHEN s.payment_state = 'unfair' THEN CAST(2.0 AS DOUBLE) ELSE CAST(0.10 AS DOUBLE) END AS rate FROM tv LEFT JOIN summary s ON s.policyid = tv.policyid AND s.customerid = tv.customerid)
SELECT policyid, customerid, claim_count, complaint_count, payment_state, CAST(CASE WHEN cur IS NULL OR mat IS NULL THEN NULL WHEN CAST(mat - cur AS DOUBLE) > cur * rate THEN 1 ELSE -1 END AS INTEGER) AS risk FROM scored
