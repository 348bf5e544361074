SELECT DISTINCT ticket_id, customernumber, website, "timestamp"
FROM purchases play
WHERE feed = 'instant' AND ticket_id IS NOT NULL AND customernumber IS NOT NULL
    AND website IS NOT NULL AND "timestamp" >= 1514808000
    AND NOT EXISTS (
        FROM logins login
        WHERE login.customernumber = play.customernumber AND login.website = play.website
            AND play."timestamp" - login."timestamp" BETWEEN 0 AND 1800
    )
