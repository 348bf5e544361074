SELECT year_month, sum(amount)::DOUBLE AS total_bill FROM known_bookings GROUP BY year_month
