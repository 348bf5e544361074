WITH months AS (
    SELECT
        product, year, month, type, count(*) AS items_sold,
        count(DISTINCT customernumber) AS buyers, coalesce(sum(amount), 0) AS bill
    FROM dated_bookings
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (bill),
    this.bill::DOUBLE AS total_bill,
    this.bill::DOUBLE / nullif(sum(this.bill) OVER (PARTITION BY this.year, this.month), 0)::DOUBLE
        AS month_share,
    earlier.bill::DOUBLE AS bill_year_before
FROM months this
LEFT JOIN months earlier
    ON (earlier.product, earlier.year + 1, earlier.month) = (this.product, this.year, this.month)
