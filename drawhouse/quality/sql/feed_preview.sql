WITH raw_values AS (
    SELECT 'logins' AS feed, load_date, [*COLUMNS(* EXCLUDE (load_date))] AS texts
    FROM customer_logins
    UNION ALL
    SELECT 'registrations', load_date, [*COLUMNS(* EXCLUDE (load_date))] FROM customer_registrations
    UNION ALL
    SELECT 'lottery', load_date, [*COLUMNS(* EXCLUDE (load_date))] FROM lottery_purchases
    UNION ALL
    SELECT 'instant', load_date, [*COLUMNS(* EXCLUDE (load_date))] FROM instant_purchases
),
lines AS (
    SELECT feed, load_date, array_to_string([coalesce(text, '') FOR text IN texts], ';') AS line
    FROM raw_values
)
SELECT
    feed,
    (row_number() OVER (PARTITION BY feed ORDER BY load_date, line))::INT AS position,
    load_date,
    line
FROM lines
QUALIFY position <= 10
