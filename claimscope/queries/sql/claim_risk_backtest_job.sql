-- Investigated claims by year and by the risk their policy had just before them.
WITH RECURSIVE c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT DISTINCT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
pay AS (SELECT policyid, NOT contains('"received"', coalesce(status, '')) AS invalid,
               CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(datetime) AS DATE) END AS day
        FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
findings AS (SELECT claimid, lower(trim(outcome)) AS outcome FROM claim_reviews
             WHERE lower(trim(outcome)) IN ('confirmed', 'cleared')
             QUALIFY row_number() OVER (PARTITION BY claimid ORDER BY decided_on DESC, review_id DESC) = 1),
rated AS (SELECT row_number() OVER () AS n, policyid, outcome,
                 CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(datetime) AS DATE) END AS day
          FROM cl JOIN findings USING (claimid)),
state AS (SELECT n, count(pay.policyid) AS total, count_if(pay.invalid) AS k
          FROM rated LEFT JOIN pay ON pay.policyid = rated.policyid AND pay.day < rated.day GROUP BY n),
terms AS (SELECT DISTINCT policyid, customerid IN (SELECT customerid FROM c) AS known,
          CASE WHEN regexp_full_match(trim(avgclaimamount), '[+-]?[0-9]+') THEN TRY_CAST(trim(avgclaimamount) AS BIGINT) END AS amount,
          CASE WHEN regexp_full_match(trim(tenure), '[+-]?[0-9]+') THEN TRY_CAST(trim(tenure) AS INTEGER) END AS ten,
          CASE WHEN regexp_full_match(trim(split_part(date, '-', 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(date, '-', 1)) AS INTEGER) END AS start_year
          FROM p),
sched(amount, ten, k, v) AS (
  SELECT DISTINCT amount, ten, 0, amount FROM terms WHERE amount IS NOT NULL AND ten > 0 AND start_year IS NOT NULL
  UNION ALL
  SELECT amount, ten, k + 1, TRY_CAST(trunc(v * CAST(0.25 AS DOUBLE) + v) AS BIGINT) FROM sched WHERE k < ten),
payoffs AS (SELECT rated.n, terms.known AND state.k > 0 AND state.total // greatest(state.k, 1) >= 2 AS unfair,
              CASE WHEN ten <= 0 THEN 0 WHEN year(day) - start_year BETWEEN 1 AND ten
                   THEN (SELECT v FROM sched s WHERE s.amount = terms.amount AND s.ten = terms.ten AND s.k = year(day) - start_year)
                   ELSE 0 END AS cur,
              CASE WHEN ten <= 0 THEN 0
                   ELSE (SELECT v FROM sched s WHERE s.amount = terms.amount AND s.ten = terms.ten AND s.k = terms.ten) END AS mat
            FROM rated JOIN state USING (n) JOIN terms ON terms.policyid = rated.policyid
            WHERE day IS NOT NULL AND amount IS NOT NULL AND ten IS NOT NULL AND start_year IS NOT NULL),
risks AS (SELECT n, min(CASE WHEN cur IS NULL OR mat IS NULL THEN NULL
                             WHEN CAST(mat - cur AS DOUBLE) > cur * CASE WHEN unfair THEN CAST(2.0 AS DOUBLE) ELSE CAST(0.10 AS DOUBLE) END THEN 1
                             ELSE -1 END) AS risk FROM payoffs GROUP BY n)
SELECT CAST(year(day) AS INTEGER) AS year, CASE risk WHEN -1 THEN 'high' WHEN 1 THEN 'low' ELSE 'unrated' END AS rating,
       count(*) AS claims, count_if(outcome = 'confirmed') AS confirmed, count_if(outcome = 'confirmed') / count(*) AS confirmed_share
FROM rated LEFT JOIN risks USING (n) WHERE day IS NOT NULL GROUP BY 1, 2
