-- Policies whose last due up to the end of 2024 was missed, with their runs of missed dues.
WITH d AS (SELECT policyid, due_on, due_id, NOT contains('"received"', coalesce(status, '')) AS missed
           FROM premium_dues WHERE due_on <= DATE '2024-12-31'),
r AS (SELECT *, count(*) FILTER (NOT missed) OVER (PARTITION BY policyid ORDER BY due_on, due_id
                                                  ROWS UNBOUNDED PRECEDING) AS run FROM d),
runs AS (SELECT policyid, run, count(*) FILTER (missed) AS missed, count(*) AS dues, min(due_on) FILTER (missed) AS since
         FROM r GROUP BY policyid, run)
SELECT policyid, arg_max(missed, run) AS missed_in_a_row, arg_max(since, run) AS behind_since,
       max(missed) AS longest_run, CAST(sum(missed) AS BIGINT) AS missed, CAST(sum(dues) AS BIGINT) AS dues
FROM runs GROUP BY policyid HAVING arg_max(missed, run) > 0
