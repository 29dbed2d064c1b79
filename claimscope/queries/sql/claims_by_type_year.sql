-- Claims per trimmed upper-cased type and valid claim year.
WITH cl AS (SELECT * FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> '')
SELECT upper(trim(type)) AS claim_type,
       CAST(CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NOT NULL THEN year(CAST(TRY_STRPTIME(trim(datetime), '%Y-%m-%d') AS DATE)) END AS INTEGER) AS year,
       count(*) AS claims
FROM cl GROUP BY ALL
