WITH delivered AS (
    WITH listed_rows AS (
        -- include quality/feed_rows
    )
    -- include quality/rows_with_reasons
),
proposed AS (
    WITH listed_rows AS (SELECT *, corrected AS fields FROM feed_corrections)
    -- include quality/rows_with_reasons
),
usable AS (
    SELECT feed, original AS fields, first(corrected ORDER BY corrected_on, correction_id) AS fixed
    FROM proposed WHERE reasons = '' AND len(corrected) = len(original)
    GROUP BY feed, original
),
settled AS (
    SELECT
        feed, reasons, fixed IS NULL AS is_held, if(is_held OR reasons = '', fields, fixed) AS f,
        load_date
    FROM delivered LEFT JOIN usable USING (feed, fields)
),
earlier AS (
    -- include plans/warehouse_full_load
),
later AS (
    WITH customer_logins AS (
        FROM customer_logins WHERE false
        UNION ALL SELECT f[1], f[2], f[3], load_date FROM settled WHERE feed = 'logins'
    ),
    customer_registrations AS (
        FROM customer_registrations WHERE false
        UNION ALL SELECT
            f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14],
            load_date
        FROM settled WHERE feed = 'registrations'
    ),
    lottery_purchases AS (
        FROM lottery_purchases WHERE false
        UNION ALL SELECT
            f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], load_date
        FROM settled WHERE feed = 'lottery'
    ),
    instant_purchases AS (
        FROM instant_purchases WHERE false
        UNION ALL SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], load_date
        FROM settled WHERE feed = 'instant'
    ),
    -- include model/star_schema
    , kept AS (
        SELECT 'websites' AS table_name, name AS item FROM websites
        UNION ALL SELECT 'products', name FROM products
        UNION ALL SELECT 'times', "timestamp"::VARCHAR FROM times
    )
    SELECT *, (SELECT list(item) FROM kept WHERE kept.table_name = totals.table_name) AS items
    FROM (
        -- include plans/warehouse_full_load
    ) totals
),
never_lost AS (
    SELECT table_name, count(DISTINCT item) AS all_rows
    FROM (
        SELECT table_name, unnest(items) AS item FROM later
        UNION ALL SELECT 'websites', name FROM websites
        UNION ALL SELECT 'products', name FROM products
        UNION ALL SELECT 'times', "timestamp"::VARCHAR FROM times
    )
    GROUP BY table_name
)
SELECT
    'warehouse' AS scope, table_name AS item, earlier.row_count AS rows_before,
    coalesce(all_rows, later.row_count) AS rows_after, earlier.amount_total AS amount_before,
    later.amount_total AS amount_after
FROM earlier JOIN later USING (table_name) LEFT JOIN never_lost USING (table_name)
UNION ALL
SELECT feed, reason, count(*), count(*) FILTER (is_held), NULL, NULL
FROM (SELECT feed, is_held, unnest(string_split(reasons, ',')) AS reason FROM settled)
WHERE reason <> ''
GROUP BY feed, reason
