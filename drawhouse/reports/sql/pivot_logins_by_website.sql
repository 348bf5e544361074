SELECT
    year_month,
    count(*) FILTER (website = 'siteAlder') AS site_alder,
    count(*) FILTER (website = 'siteBirch') AS site_birch,
    count(*) FILTER (website = 'siteCedar') AS site_cedar,
    count(*) FILTER (website = 'siteDogwood') AS site_dogwood
FROM dated_logins
GROUP BY year_month
