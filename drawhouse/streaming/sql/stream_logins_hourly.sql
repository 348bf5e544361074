SELECT
    website,
    "timestamp" // 3600 * 3600 AS hour_start,
    count(DISTINCT (customernumber, "timestamp")) AS logins
FROM valid_events JOIN times USING ("timestamp")
WHERE feed = 'logins' AND load_date - "date" BETWEEN 0 AND 7
GROUP BY ALL
