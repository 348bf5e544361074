SELECT 'customers' AS table_name, count(*) AS row_count, NULL::DOUBLE AS amount_total FROM customers
UNION ALL SELECT 'websites', count(*), NULL FROM websites
UNION ALL SELECT 'tickets', count(*), coalesce(sum(amount), 0)::DOUBLE FROM tickets
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'times', count(*), NULL FROM times
UNION ALL SELECT 'registrations', count(*), NULL FROM registrations
UNION ALL SELECT 'logins', count(*), NULL FROM logins
UNION ALL SELECT 'bookings', count(*), coalesce(sum(amount), 0)::DOUBLE FROM bookings
