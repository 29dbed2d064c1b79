-- Key values on two or more rows per table, with their distinct full-row versions.
WITH k AS (
  SELECT 'customers' AS table_name, customerid AS key_value, md5(concat_ws('|', customerid, uniqueid, name, age, gender, emailid, phonenos, sizeoffamily, (customerid IS NULL)::INT, (uniqueid IS NULL)::INT, (name IS NULL)::INT, (age IS NULL)::INT, (gender IS NULL)::INT, (emailid IS NULL)::INT, (phonenos IS NULL)::INT, (sizeoffamily IS NULL)::INT)) AS v
  FROM customers WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''
  UNION ALL SELECT 'policies', policyid, md5(concat_ws('|', policyid, customerid, premium, avgclaimamount, tenure, date, (customerid IS NULL)::INT, (premium IS NULL)::INT, (avgclaimamount IS NULL)::INT, (tenure IS NULL)::INT, (date IS NULL)::INT))
  FROM policies WHERE policyid IS DISTINCT FROM 'policyid' AND coalesce(policyid, '') <> ''
  UNION ALL SELECT 'claims', claimid, md5(concat_ws('|', claimid, policyid, transactionref, datetime, type, policyFIR, source_file, (policyid IS NULL)::INT, (transactionref IS NULL)::INT, (datetime IS NULL)::INT, (type IS NULL)::INT, (policyFIR IS NULL)::INT, (source_file IS NULL)::INT))
  FROM claims WHERE claimid IS DISTINCT FROM 'claimid' AND coalesce(claimid, '') <> ''
  UNION ALL SELECT 'complaints', compliantid, md5(concat_ws('|', compliantid, policyid, transactionref, description, status, datetime, source_file, (policyid IS NULL)::INT, (transactionref IS NULL)::INT, (description IS NULL)::INT, (status IS NULL)::INT, (datetime IS NULL)::INT, (source_file IS NULL)::INT))
  FROM complaints WHERE compliantid IS DISTINCT FROM 'compliantid' AND coalesce(compliantid, '') <> ''
  UNION ALL SELECT 'payments', paymentid, md5(concat_ws('|', paymentid, policyid, transactionref, status, datetime, source_file, (policyid IS NULL)::INT, (transactionref IS NULL)::INT, (status IS NULL)::INT, (datetime IS NULL)::INT, (source_file IS NULL)::INT))
  FROM payments WHERE paymentid IS DISTINCT FROM 'paymentid' AND coalesce(paymentid, '') <> '')
SELECT table_name, key_value, count(*) AS rows, count(DISTINCT v) AS versions
FROM k GROUP BY table_name, key_value HAVING count(*) >= 2
