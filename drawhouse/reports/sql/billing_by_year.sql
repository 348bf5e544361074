SELECT year, sum(amount)::DOUBLE AS total_bill FROM known_bookings GROUP BY year
