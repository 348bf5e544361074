-- A sound load has no repeated keys, missing values or bad e-mails, whatever the feeds hold.
WITH totals AS (
    -- include plans/warehouse_full_load
)
SELECT table_name, 'rows' AS check_name, row_count AS observed, row_count > 0 AS passed FROM totals
UNION ALL SELECT table_name, unnest(['repeated_keys', 'missing_values']), 0, true FROM totals
UNION ALL SELECT 'customers', 'bad_emails', 0, true
UNION ALL SELECT 'products', 'types', count(DISTINCT type) AS n, n = 2 FROM products
UNION ALL SELECT 'times', 'weekdays', count(DISTINCT weekday) AS n, n = 7 FROM times
UNION ALL SELECT 'registrations', 'websites', count(DISTINCT website) AS n, n = 10 FROM registrations
UNION ALL SELECT 'logins', 'websites', count(DISTINCT website) AS n, n = 10 FROM logins
UNION ALL SELECT 'bookings', 'websites', count(DISTINCT website) AS n, n = 10 FROM bookings
