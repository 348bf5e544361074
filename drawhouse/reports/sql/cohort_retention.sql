WITH members AS (
    SELECT
        customernumber,
        date_trunc('month', min("date")) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM dated_registrations
    GROUP BY customernumber
),
activity AS (
    -- include reports/dated_activity
)
SELECT
    year(cohort)::INT AS cohort_year,
    month(cohort)::INT AS cohort_month,
    date_diff('month', cohort, "date")::INT AS months_since,
    cohort_size,
    count(DISTINCT customernumber) AS active_customers,
    count(DISTINCT customernumber) / cohort_size AS retention,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM members JOIN activity USING (customernumber)
WHERE fact <> 'registration' AND "date" >= cohort
GROUP BY cohort, months_since, cohort_size
