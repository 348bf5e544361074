WITH bought AS (
    SELECT customernumber, product, count(*) OVER (PARTITION BY product) AS buyers
    FROM bookings
    GROUP BY customernumber, product
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) AS buyers_both,
    count(*) * (SELECT count(DISTINCT customernumber) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customernumber = b.customernumber AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers
