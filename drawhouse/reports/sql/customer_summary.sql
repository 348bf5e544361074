WITH activity AS (
    -- include reports/dated_activity
),
favourites AS (
    SELECT customernumber AS id, product AS top_product FROM dated_bookings
    GROUP BY customernumber, product
    QUALIFY row_number() OVER (PARTITION BY customernumber ORDER BY count(*) DESC, product) = 1
)
SELECT
    id AS customernumber,
    count(*) FILTER (fact = 'registration') AS registrations,
    count(*) FILTER (fact = 'login') AS logins,
    count(*) FILTER (fact = 'booking') AS bookings,
    count(DISTINCT website) AS websites,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill,
    max("timestamp") FILTER (fact = 'login') AS last_login,
    min("timestamp") FILTER (fact = 'booking') AS first_booking,
    max("timestamp") FILTER (fact = 'booking') AS last_booking,
    top_product
FROM customers
LEFT JOIN favourites USING (id)
LEFT JOIN activity ON activity.customernumber = id
GROUP BY id, top_product
