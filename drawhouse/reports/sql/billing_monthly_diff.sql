SELECT
    year_month,
    (sum(amount) - lag(sum(amount)) OVER (ORDER BY year, month))::DOUBLE AS monthly_diff
FROM dated_bookings
GROUP BY year, month, year_month
ORDER BY year, month
