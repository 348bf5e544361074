SELECT
    year, sovereignstate, federalstate, count(*) AS bookings,
    count(DISTINCT customernumber) AS buyers, coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM dated_bookings
JOIN (
    -- include model/customer_history
) home ON home.id = customernumber
WHERE (version = 1 OR valid_from <= "timestamp") AND (valid_to IS NULL OR "timestamp" < valid_to)
GROUP BY ALL
