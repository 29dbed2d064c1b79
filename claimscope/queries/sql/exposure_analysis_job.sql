-- Every day of cover up to 2024, by calendar year and year of cover, and the claims on it.
WITH p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
terms AS (SELECT row_number() OVER () AS id, policyid, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS start, CASE WHEN regexp_full_match(trim(tenure), '[+-]?[0-9]+') THEN TRY_CAST(trim(tenure) AS INTEGER) END AS tenure,
                 CASE WHEN regexp_full_match(trim(avgclaimamount), '[+-]?[0-9]+') THEN TRY_CAST(trim(avgclaimamount) AS BIGINT) END AS amount FROM (SELECT DISTINCT * FROM p)),
periods AS (SELECT id, policyid, amount, n AS policy_year, start + to_years(CAST(n - 1 AS INTEGER)) AS first,
                   start + to_years(CAST(n AS INTEGER)) AS next
            FROM terms, range(1, 2100) years(n)
            WHERE amount IS NOT NULL AND n <= tenure AND start + to_years(CAST(n - 1 AS INTEGER)) <= DATE '2024-12-31'),
split AS (SELECT *, unnest(range(year(first), least(year(next), 2024) + 1)) AS year FROM periods),
at_risk AS (SELECT year, policy_year, sum(least(next, make_date(year + 1, 1, 1))::DATE - greatest(first, make_date(year, 1, 1))::DATE)
                   / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS exposure_years
            FROM split WHERE next > make_date(year, 1, 1) GROUP BY year, policy_year),
filed AS (SELECT policyid, CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(datetime) AS DATE) END AS day FROM (SELECT DISTINCT * FROM cl)),
brought AS (SELECT year(day) AS year, policy_year, count(*) AS claims, CAST(sum(amount) AS DECIMAL(38, 0)) AS claim_cost
            FROM filed JOIN periods USING (policyid) WHERE first <= day AND day < next AND year(day) <= 2024 GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(policy_year AS INTEGER) AS policy_year, exposure_years,
       coalesce(claims, 0) AS claims, coalesce(claim_cost, 0) AS claim_cost,
       CAST(coalesce(claim_cost, 0) AS DOUBLE) / exposure_years AS cost_per_year
FROM at_risk LEFT JOIN brought USING (year, policy_year)
