SELECT
    customernumber, year, month,
    count(*) AS bookings,
    coalesce(sum(amount) FILTER (type = 'lottery_game'), 0)::DOUBLE AS lottery_bill,
    coalesce(sum(amount) FILTER (type = 'instant_game'), 0)::DOUBLE AS instant_bill,
    coalesce(sum(sum(amount)) OVER (PARTITION BY customernumber ORDER BY year, month), 0)::DOUBLE
        AS running_bill
FROM known_bookings
GROUP BY customernumber, year, month
