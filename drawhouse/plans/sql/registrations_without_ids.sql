SELECT customernumber, id AS website_id, website, "timestamp"
FROM registrations JOIN websites ON name = website
