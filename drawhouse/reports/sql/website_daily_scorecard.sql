SELECT
    website,
    "date" AS activity_date,
    count(*) FILTER (fact = 'registration') AS registrations,
    count(*) FILTER (fact = 'login') AS logins,
    count(DISTINCT customernumber) FILTER (fact = 'login') AS visitors,
    count(*) FILTER (fact = 'booking') AS bookings,
    count(DISTINCT customernumber) FILTER (fact = 'booking') AS buyers,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM (
    -- include reports/dated_activity
)
GROUP BY ALL
