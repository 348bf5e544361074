SELECT
    ticket_id AS id,
    first(amount ORDER BY load_date DESC, amount, fee)::DOUBLE AS amount,
    first(fee ORDER BY load_date DESC, amount, fee)::DOUBLE AS fee,
    first(winnings ORDER BY winnings IS NULL, load_date DESC, winnings)::DOUBLE AS winnings,
    min(load_date) AS first_load,
    max(load_date) AS last_load
FROM valid_tickets
GROUP BY ticket_id
