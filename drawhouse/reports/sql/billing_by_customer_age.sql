WITH with_birth AS (
    SELECT
        *,
        CASE WHEN regexp_matches(dateofbirth, '^\d{4}-\d\d-\d\d') AND dateofbirth NOT LIKE '0000%'
            THEN try_cast(left(dateofbirth, 10) AS DATE) END AS born
    FROM known_bookings
)
SELECT
    CASE WHEN born <= "date"
        THEN (year - year(born) - ((month, day) < (month(born), day(born)))::INT)::INT END AS age,
    type,
    count(*) AS bookings,
    count(DISTINCT customernumber) AS customers,
    coalesce(sum(amount), 0)::DOUBLE AS total_bill
FROM with_birth
GROUP BY ALL
