WITH paused AS (
    SELECT
        *,
        "timestamp" - lag("timestamp") OVER (
            PARTITION BY customernumber, website ORDER BY "timestamp"
        ) AS pause
    FROM dated_logins
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800) OVER (
            PARTITION BY customernumber, website ORDER BY "timestamp"
        ) AS visit
    FROM paused
)
SELECT
    customernumber, website,
    min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS logins
FROM numbered
GROUP BY customernumber, website, visit
