SELECT type, month, count(*) AS items_sold FROM dated_bookings GROUP BY ALL
