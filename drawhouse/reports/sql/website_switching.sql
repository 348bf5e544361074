WITH steps AS (
    SELECT
        customernumber,
        lag(website) OVER (PARTITION BY customernumber ORDER BY "timestamp", website) AS from_website,
        website AS to_website
    FROM dated_logins
)
SELECT
    from_website,
    to_website,
    count(*) AS moves,
    count(DISTINCT customernumber) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_website) AS share
FROM steps
WHERE from_website IS NOT NULL
GROUP BY from_website, to_website
