SELECT
    count(*) AS row_count,
    3 AS column_count,
    count(*) - count("timestamp") AS null_timestamp,
    count(*) - count(site) AS null_site,
    count(*) - count(customernumber) AS null_customernumber,
    count(DISTINCT site) FILTER (site SIMILAR TO '[0-9]*') AS digit_sites,
    count(DISTINCT customernumber) FILTER (customernumber NOT SIMILAR TO '[0-9]*')
        AS nondigit_customernumbers
FROM customer_logins
