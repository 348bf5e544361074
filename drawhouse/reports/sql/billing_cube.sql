SELECT
    year, website, type,
    count(*) AS bookings,
    count(DISTINCT customernumber) AS buyers,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM dated_bookings
GROUP BY CUBE (year, website, type)
HAVING count(*) > 0
