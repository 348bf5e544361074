WITH counts (table_name, raw_rows, valid_rows, loaded_rows) AS (
    SELECT
        'customers', (SELECT count(*) FROM customer_registrations),
        (SELECT count(*) FROM valid_customers), (SELECT count(*) FROM customers)
    UNION ALL SELECT
        'registrations', (SELECT count(*) FROM customer_registrations),
        (SELECT count(*) FROM valid_events WHERE feed = 'registrations'),
        (SELECT count(*) FROM registrations)
    UNION ALL SELECT
        'logins', (SELECT count(*) FROM customer_logins),
        (SELECT count(*) FROM valid_events WHERE feed = 'logins'), (SELECT count(*) FROM logins)
    UNION ALL SELECT
        'tickets', (SELECT count(*) FROM purchases),
        (SELECT count(*) FROM valid_tickets), (SELECT count(*) FROM tickets)
    UNION ALL SELECT
        'bookings', (SELECT count(*) FROM purchases),
        (SELECT count(*) FROM valid_bookings), (SELECT count(*) FROM bookings)
)
SELECT
    table_name, raw_rows, raw_rows - valid_rows AS rejected_rows,
    valid_rows - loaded_rows AS duplicate_rows, loaded_rows
FROM counts
