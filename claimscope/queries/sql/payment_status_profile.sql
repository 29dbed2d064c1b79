-- Each raw payment status with its count and whether it is invalid.
SELECT status, count(*) AS payments, NOT contains('"received"', coalesce(status, '')) AS invalid
FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> ''
GROUP BY status
