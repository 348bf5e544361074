SELECT
    product,
    year,
    count(*) AS bookings,
    sum(t.amount)::DOUBLE AS stakes,
    sum(t.fee)::DOUBLE AS fees,
    count(t.winnings) AS settled,
    count(*) FILTER (t.winnings > 0) AS wins,
    coalesce(sum(t.winnings), 0)::DOUBLE AS winnings,
    sum(t.winnings)::DOUBLE / nullif(sum(t.amount) FILTER (t.winnings IS NOT NULL), 0)::DOUBLE
        AS payout_ratio
FROM dated_bookings JOIN tickets t ON t.id = ticket_id
GROUP BY ALL
