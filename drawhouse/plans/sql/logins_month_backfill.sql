WITH arrivals AS (
    SELECT year, month, min(load_date) <= "date" + 1 AS on_time
    FROM valid_events JOIN times USING ("timestamp")
    WHERE feed = 'logins'
    GROUP BY customernumber, website, "timestamp", year, month, "date"
)
SELECT year, month, count(*) FILTER (on_time) AS rows_before, count(*) AS rows_after
FROM arrivals
WHERE on_time OR year = 2019
GROUP BY ALL
