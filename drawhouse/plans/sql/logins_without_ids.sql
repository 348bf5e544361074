SELECT customernumber, id AS website_id, website, "timestamp"
FROM logins JOIN websites ON name = website
