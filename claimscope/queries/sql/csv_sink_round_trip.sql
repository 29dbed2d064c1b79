-- Customers without header and blank rows, empty strings read back as null.
SELECT nullif(customerid, '') AS customerid, nullif(uniqueid, '') AS uniqueid, nullif(name, '') AS name,
       nullif(age, '') AS age, nullif(gender, '') AS gender, nullif(emailid, '') AS emailid,
       nullif(phonenos, '') AS phonenos, nullif(sizeoffamily, '') AS sizeoffamily
FROM customers
WHERE customerid IS DISTINCT FROM 'customerid' AND coalesce(customerid, '') <> ''
