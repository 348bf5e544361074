SELECT
    feed, ticket_id, website, w.id AS website_id, product, p.id AS product_id,
    amount::DOUBLE AS amount, betindex
FROM purchases
LEFT JOIN stored_websites w ON w.name = website
LEFT JOIN stored_products p ON p.name = product
