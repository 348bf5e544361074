SELECT
    customernumber, w.id AS website_id, website, "timestamp", ticket_id, p.id AS product_id,
    product, currency, amount::DOUBLE AS amount
FROM bookings JOIN websites w ON w.name = website JOIN products p ON p.name = product
