-- Each customer's dated events, with the days since their latest event on an earlier day.
WITH c AS (SELECT * FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''),
p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
cm AS (SELECT * FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''),
pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''),
held AS (SELECT * FROM p WHERE customerid IN (SELECT customerid FROM c)),
pairs AS (SELECT DISTINCT policyid, customerid FROM held),
activity AS (SELECT policyid, 'claim' AS kind, claimid AS event_id, datetime FROM cl
             UNION ALL SELECT policyid, 'complaint', compliantid, datetime FROM cm
             UNION ALL SELECT policyid, 'payment', paymentid, datetime FROM pay),
events AS (SELECT customerid, policyid, 'policy' AS kind, policyid AS event_id, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS event_date FROM held
           UNION SELECT customerid, policyid, kind, event_id, CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(datetime) AS DATE) END FROM activity JOIN pairs USING (policyid)),
days AS (SELECT customerid, event_date, lag(event_date) OVER (PARTITION BY customerid ORDER BY event_date) AS before
         FROM (SELECT DISTINCT customerid, event_date FROM events WHERE event_date IS NOT NULL))
SELECT customerid, policyid, kind, event_id, event_date, CAST(event_date - before AS INTEGER) AS days_since_previous
FROM events JOIN days USING (customerid, event_date)
