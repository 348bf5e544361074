SELECT year_month, count(*) AS bookings, sum(amount)::DOUBLE AS total_bill
FROM known_bookings
GROUP BY year_month
