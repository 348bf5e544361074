SELECT
    website,
    year,
    (row_number() OVER (
        PARTITION BY website, year ORDER BY coalesce(sum(amount), 0) DESC, customernumber
    ))::INT AS position,
    customernumber,
    email,
    count(*) AS bookings,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM known_bookings
GROUP BY website, year, customernumber, email
QUALIFY position <= 10
