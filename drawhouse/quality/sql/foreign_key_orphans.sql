WITH facts AS (
    SELECT 'registrations' AS fact_table, * FROM registrations
    UNION ALL BY NAME SELECT 'logins' AS fact_table, * FROM logins
    UNION ALL BY NAME SELECT 'bookings' AS fact_table, * FROM bookings
),
pointers (fact_table, column_name, target, is_found) AS (
    SELECT fact_table, 'customernumber', customernumber::VARCHAR,
        customernumber IN (SELECT id FROM customers) FROM facts
    UNION ALL SELECT fact_table, 'website_id', website,
        website IN (SELECT name FROM websites) FROM facts
    UNION ALL SELECT fact_table, 'timestamp', "timestamp"::VARCHAR,
        "timestamp" IN (SELECT "timestamp" FROM times) FROM facts
    UNION ALL SELECT fact_table, 'ticket_id', ticket_id,
        ticket_id IN (SELECT id FROM tickets) FROM facts
    UNION ALL SELECT fact_table, 'product_id', product,
        product IN (SELECT name FROM products) FROM facts
),
declared (fact_table, column_name) AS (
    SELECT fact, unnest(['customernumber', 'website_id', 'timestamp'])
    FROM (VALUES ('registrations'), ('logins'), ('bookings')) AS names (fact)
    UNION ALL SELECT 'bookings', unnest(['ticket_id', 'product_id'])
)
SELECT
    fact_table,
    column_name,
    count(target) AS fact_rows,
    count(target) FILTER (NOT is_found) AS orphan_rows,
    count(DISTINCT target) FILTER (NOT is_found) AS orphan_values
FROM declared LEFT JOIN pointers USING (fact_table, column_name)
GROUP BY ALL
