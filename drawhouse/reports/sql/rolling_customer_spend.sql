WITH days AS (
    SELECT customernumber, "date", coalesce(sum(amount), 0) AS bill FROM dated_bookings GROUP BY ALL
)
SELECT
    customernumber,
    today."date" AS booking_date,
    today.bill::DOUBLE AS day_bill,
    (sum(past.bill) FILTER (past."date" > today."date" - 7))::DOUBLE AS bill_7d,
    sum(past.bill)::DOUBLE AS bill_30d
FROM days today JOIN days past USING (customernumber)
WHERE past."date" BETWEEN today."date" - 29 AND today."date"
GROUP BY ALL
