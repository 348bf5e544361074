SELECT
    year, month, sovereignstate, federalstate,
    count(*) AS registrations,
    count(DISTINCT customernumber) AS customers
FROM dated_registrations JOIN customers ON id = customernumber
GROUP BY ALL
