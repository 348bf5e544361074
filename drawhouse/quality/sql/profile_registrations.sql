SELECT
    count(*) AS row_count,
    14 AS column_count,
    count(*) - count("timestamp") AS null_timestamp,
    count(*) - count(site) AS null_site,
    count(*) - count(customeremail) AS null_customeremail,
    count(*) - count(familyname) AS null_familyname,
    count(*) - count(givennames) AS null_givennames,
    count(*) - count(customernumber) AS null_customernumber,
    count(*) - count(dateofbirth) AS null_dateofbirth,
    count(*) FILTER (customeremail NOT SIMILAR TO '[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}')
        AS invalid_emails,
    count(*) - count(DISTINCT [customernumber]) AS duplicate_customernumbers
FROM customer_registrations
