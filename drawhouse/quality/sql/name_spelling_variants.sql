WITH used AS (
    SELECT domain, value, count(*) AS feed_rows
    FROM (
        SELECT 'website' AS domain, site AS value FROM staged_rows
        UNION ALL SELECT 'product', product FROM purchases
        UNION ALL SELECT 'currency', currency FROM purchases
    )
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    domain, value, first(value) OVER (alike ORDER BY feed_rows DESC, value) AS usual_value,
    feed_rows, feed_rows / sum(feed_rows) OVER alike AS share
FROM used
WINDOW alike AS (PARTITION BY domain, lower(trim(value, ' ')))
QUALIFY value <> usual_value
