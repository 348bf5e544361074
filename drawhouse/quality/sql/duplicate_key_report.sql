WITH keyed AS (
    SELECT
        'logins' AS feed,
        -- include model/customer_number
        || '|' || site || '|' ||
        -- include model/epoch_of_time_text
        AS key_text,
        [*COLUMNS(* EXCLUDE (load_date))] AS texts,
        load_date
    FROM customer_logins raw
    UNION ALL
    SELECT
        'registrations',
        -- include model/customer_number
        || '',
        [*COLUMNS(* EXCLUDE (load_date))],
        load_date
    FROM customer_registrations raw
    UNION ALL
    SELECT 'lottery', ticketid, [*COLUMNS(* EXCLUDE (load_date))], load_date FROM lottery_purchases
    UNION ALL
    SELECT
        'instant', ticketexternalid || '|' || aggregationkey, [*COLUMNS(* EXCLUDE (load_date))],
        load_date
    FROM instant_purchases
)
SELECT
    feed, key_text, count(*) AS copies, count(DISTINCT texts) AS versions,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING copies > 1
