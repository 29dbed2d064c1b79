-- Yearly payoff schedule of each distinct policy's terms.
WITH RECURSIVE c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
cm AS (SELECT * FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''),
pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
pairs AS (SELECT DISTINCT policyid, customerid FROM p WHERE customerid IN (SELECT customerid FROM c)),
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
                                AND vals.start_year = terms.start_year)
SELECT DISTINCT t.policyid, t.amount, t.ten AS tenure, t.start_year, t.start_year + s.k AS year, s.v AS payoff FROM terms t JOIN sched s ON s.amount = t.amount AND s.ten = t.ten AND s.start_year = t.start_year AND s.k >= 1
