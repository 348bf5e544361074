WITH offers AS (
    SELECT min(load_date) < '2019-07-01' AS in_first, max(load_date) >= '2019-01-01' AS in_second
    FROM valid_events WHERE feed = 'logins'
    GROUP BY customernumber, website, "timestamp"
)
SELECT 1 AS run, count(*) AS offered, count(*) AS appended, count(*) AS stored
FROM offers WHERE in_first
UNION ALL
SELECT 2, count(*) FILTER (in_second), count(*) FILTER (NOT in_first), count(*) FROM offers
UNION ALL
SELECT 3, count(*), 0, count(*) FROM offers
