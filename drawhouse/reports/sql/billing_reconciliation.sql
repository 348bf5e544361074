WITH labelled AS (
    SELECT
        coalesce(year_month, 'undated') AS period,
        CASE
            WHEN customernumber IN (SELECT id FROM customers) THEN 'known'
            WHEN customernumber IN (SELECT customernumber FROM stage_registrations) THEN 'rejected'
            ELSE 'unregistered'
        END AS customer_status,
        amount
    FROM bookings LEFT JOIN times USING ("timestamp")
)
SELECT period, customer_status, count(*) AS bookings, sum(amount)::DOUBLE AS total_bill
FROM labelled
GROUP BY ALL
