WITH later AS (
    -- include quality/comparable_rows
),
earlier AS (
    WITH customer_logins AS (FROM customer_logins WHERE load_date < DATE '2020-01-01'),
    customer_registrations AS (FROM customer_registrations WHERE load_date < DATE '2020-01-01'),
    lottery_purchases AS (FROM lottery_purchases WHERE load_date < DATE '2020-01-01'),
    instant_purchases AS (FROM instant_purchases WHERE load_date < DATE '2020-01-01'),
    -- include model/star_schema
    -- include quality/comparable_rows
),
matched AS (
    SELECT
        table_name, customernumber, ticket_id, website, product, "timestamp",
        CASE WHEN count(*) = 2 THEN 'updated' ELSE min(alone) END AS change,
        min(names) AS names, list(texts) AS versions
    FROM (SELECT *, 'deleted' AS alone FROM earlier UNION ALL SELECT *, 'inserted' FROM later)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (names, versions),
    CASE WHEN change = 'updated' THEN array_to_string(
        [name FOR name, i IN names IF versions[1][i] IS DISTINCT FROM versions[2][i]], ','
    ) END AS changed_columns
FROM matched
WHERE change <> 'updated' OR versions[1] IS DISTINCT FROM versions[2]
