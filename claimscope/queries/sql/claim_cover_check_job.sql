-- Each distinct claim row: what its policy's cover says, and other claims for the same.
WITH p AS (SELECT * FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''),
cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''),
cover AS (SELECT policyid, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS first, CASE WHEN regexp_full_match(trim(tenure), '[+-]?[0-9]+') THEN TRY_CAST(trim(tenure) AS BIGINT) END AS tenure FROM p),
filed AS (SELECT claimid, policyid, datetime, CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(datetime) AS DATE) END AS day, upper(trim(type)) AS type
          FROM (SELECT DISTINCT * FROM cl)),
found AS (SELECT f.*,
            EXISTS (FROM cover WHERE cover.policyid = f.policyid) AS known,
            EXISTS (FROM cover WHERE cover.policyid = f.policyid AND tenure > 0 AND first <= f.day
                    AND f.day < first + to_years(CAST(least(tenure, 10000) AS INTEGER))) AS covered,
            EXISTS (FROM cover WHERE cover.policyid = f.policyid AND (first IS NULL OR tenure IS NULL)) AS unsure,
            (SELECT count(DISTINCT o.claimid) FROM filed o
             WHERE o.policyid = f.policyid AND o.day = f.day AND o.type = f.type AND o.claimid <> f.claimid) AS repeats
          FROM filed f)
SELECT claimid, policyid, datetime,
       CASE WHEN NOT known THEN 'unknown_policy' WHEN day IS NULL THEN 'undated' WHEN covered THEN 'covered'
            WHEN unsure THEN 'cover_unknown' ELSE 'not_covered' END AS finding, repeats
FROM found
