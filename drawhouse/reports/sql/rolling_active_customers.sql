WITH visits AS (SELECT DISTINCT website, customernumber, "date" FROM dated_logins),
days AS (SELECT DISTINCT website, "date" AS login_date FROM visits)
SELECT
    website,
    login_date,
    count(DISTINCT customernumber) FILTER ("date" = login_date) AS active_1d,
    count(DISTINCT customernumber) FILTER ("date" > login_date - 7) AS active_7d,
    count(DISTINCT customernumber) AS active_30d
FROM days JOIN visits USING (website)
WHERE "date" BETWEEN login_date - 29 AND login_date
GROUP BY ALL
