WITH candidates AS (
    SELECT
        feed AS table_name,
        [false, customernumber IS NULL, site IS NULL, "timestamp" IS NULL] AS gaps
    FROM staged_rows WHERE feed IN ('registrations', 'logins')
    UNION ALL
    SELECT
        'bookings',
        [
            false, customernumber IS NULL, website IS NULL, "timestamp" IS NULL,
            ticket_id IS NULL, product IS NULL
        ]
    FROM purchases
),
required AS (
    SELECT table_name, column_name, place
    FROM unnest(['registrations', 'logins', 'bookings']) facts (table_name),
        unnest(['id', 'customernumber', 'website_id', 'timestamp', 'ticket_id', 'product_id'])
        WITH ORDINALITY columns (column_name, place)
    WHERE place <= 4 OR table_name = 'bookings'
),
counted AS (
    SELECT
        table_name, column_name, count(gaps) AS all_rows,
        count(*) FILTER (NOT list_contains(gaps, true)) AS complete_rows,
        count(*) FILTER (gaps[place]) AS gap_rows
    FROM required LEFT JOIN candidates USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name, attempt, column_name,
    if(attempt = 1, complete_rows, all_rows) AS offered_rows,
    if(attempt = 1, 0, gap_rows) AS null_rows,
    attempt = 1 OR complete_rows = all_rows AS accepted,
    if(attempt = 2 AND accepted, 2, 1) * complete_rows AS stored_rows
FROM counted, unnest([1, 2, 3]) attempts (attempt)
