WITH starts AS (
    SELECT customernumber, website, year, month, "timestamp" AS started FROM dated_registrations
    QUALIFY row_number() OVER (PARTITION BY customernumber ORDER BY "timestamp", website) = 1
),
with_login AS (
    SELECT *, (
        SELECT min("timestamp") FROM dated_logins l
        WHERE l.customernumber = s.customernumber AND "timestamp" >= started
    ) AS login
    FROM starts s
),
with_booking AS (
    SELECT *, (
        SELECT min("timestamp") FROM dated_bookings b
        WHERE b.customernumber = s.customernumber AND "timestamp" >= login
    ) AS booking
    FROM with_login s
)
SELECT
    website, year, month,
    count(*) AS registered,
    count(login) AS logged_in,
    count(booking) AS booked,
    median((booking - started)::DOUBLE) AS median_seconds_to_booking
FROM with_booking
GROUP BY ALL
