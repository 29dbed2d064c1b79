-- Payments and invalid payments per month of a valid payment date.
WITH pay AS (SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> '')
SELECT CAST(CASE WHEN regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(trim(datetime), '%Y-%m-%d') IS NOT NULL THEN date_trunc('month', CAST(TRY_STRPTIME(trim(datetime), '%Y-%m-%d') AS DATE)) END AS DATE) AS month,
       count(*) AS payments,
       count(*) FILTER (WHERE NOT contains('"received"', coalesce(status, ''))) AS invalid,
       count(*) FILTER (WHERE NOT contains('"received"', coalesce(status, ''))) / count(*) AS invalid_share
FROM pay GROUP BY ALL
