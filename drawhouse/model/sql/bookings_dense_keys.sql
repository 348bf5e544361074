SELECT
    row_number() OVER (ORDER BY "timestamp", ticket_id, customernumber, website) - 1 AS id,
    "timestamp", ticket_id, customernumber, website
FROM bookings
