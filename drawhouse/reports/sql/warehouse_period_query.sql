WITH facts AS (
    SELECT 'registrations' AS fact_table, * FROM registrations
    UNION ALL BY NAME SELECT 'logins' AS fact_table, * FROM logins
    UNION ALL BY NAME SELECT 'bookings' AS fact_table, * FROM bookings
)
SELECT
    fact_table, customernumber, website, "timestamp", sovereignstate, federalstate, weekday, hour,
    ticket_id, currency, facts.amount::DOUBLE AS amount, product, type, fee::DOUBLE AS fee,
    winnings::DOUBLE AS winnings
FROM facts
LEFT JOIN customers ON customers.id = customernumber
LEFT JOIN times USING ("timestamp")
LEFT JOIN products ON products.name = product
LEFT JOIN tickets ON tickets.id = ticket_id
WHERE "timestamp" >= epoch(DATE '2018-12-15') AND "timestamp" < epoch(DATE '2019-02-15')
