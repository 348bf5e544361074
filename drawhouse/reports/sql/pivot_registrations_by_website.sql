SELECT
    weekday,
    weekday_no,
    count(*) FILTER (website = 'siteElm') AS site_elm,
    count(*) FILTER (website = 'siteFir') AS site_fir,
    count(*) FILTER (website = 'siteGinkgo') AS site_ginkgo,
    count(*) FILTER (website = 'siteHazel') AS site_hazel
FROM (
    VALUES ('Mon', 1), ('Tue', 2), ('Wed', 3), ('Thu', 4), ('Fri', 5), ('Sat', 6), ('Sun', 7)
) AS weekdays (weekday, weekday_no)
LEFT JOIN dated_registrations USING (weekday)
GROUP BY ALL
