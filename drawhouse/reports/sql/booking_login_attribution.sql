SELECT
    b.ticket_id, b.customernumber, b.website, b."timestamp",
    l."timestamp" AS login_timestamp,
    b."timestamp" - l."timestamp" AS seconds_since_login
FROM dated_bookings b
ASOF LEFT JOIN dated_logins l
    ON l.customernumber = b.customernumber AND l.website = b.website
        AND b."timestamp" >= l."timestamp"
