-- Payment rows without header rows and fully blank rows.
SELECT * FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND NOT (coalesce(paymentid, '') = '' AND coalesce(policyid, '') = '' AND coalesce(transactionref, '') = '' AND coalesce(status, '') = '' AND coalesce(datetime, '') = '' AND coalesce(source_file, '') = '')
