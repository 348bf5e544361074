-- All rows of the star under their natural keys, with their other columns as names and texts.
SELECT
    'customers' AS table_name, id AS customernumber,
    [
        'email', 'dateofbirth', 'familyname', 'givennames', 'address', 'city', 'federalstate',
        'postalcode', 'sovereignstate', 'street'
    ] AS names,
    list_value(*COLUMNS(* EXCLUDE id)) AS texts
FROM customers
UNION ALL BY NAME
SELECT 'websites' AS table_name, name AS website FROM websites
UNION ALL BY NAME
SELECT
    'tickets' AS table_name, id AS ticket_id, ['amount', 'fee', 'winnings'] AS names,
    [amount, fee, winnings]::VARCHAR[] AS texts
FROM tickets
UNION ALL BY NAME
SELECT 'products' AS table_name, name AS product, ['type'] AS names, [type] AS texts FROM products
UNION ALL BY NAME
SELECT 'times' AS table_name, "timestamp" FROM times
UNION ALL BY NAME
SELECT 'registrations' AS table_name, * FROM registrations
UNION ALL BY NAME
SELECT 'logins' AS table_name, * FROM logins
UNION ALL BY NAME
SELECT
    'bookings' AS table_name, ticket_id, customernumber, website, "timestamp",
    ['product_id', 'currency', 'amount'] AS names, [product, currency, amount::VARCHAR] AS texts
FROM bookings
