WITH seen AS (
    SELECT domain, value, count(*) AS feed_rows
    FROM (
        SELECT 'website' AS domain, site AS value FROM staged_rows
        UNION ALL SELECT 'product', product FROM purchases
        UNION ALL SELECT 'currency', currency FROM purchases
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
),
expected AS (
    SELECT 'website' AS domain, name AS value FROM stored_websites
    UNION ALL SELECT 'product', name FROM stored_products
    UNION ALL SELECT 'currency', 'eur'
)
SELECT
    domain,
    value,
    coalesce(seen.feed_rows, 0) AS feed_rows,
    CASE
        WHEN seen.value IS NULL THEN 'unseen'
        WHEN expected.value IS NULL THEN 'unexpected'
        ELSE 'ok'
    END AS status
FROM seen FULL JOIN expected USING (domain, value)
