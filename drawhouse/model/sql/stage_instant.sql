SELECT * REPLACE (
    priceineur::DOUBLE AS priceineur,
    feeineur::DOUBLE AS feeineur,
    winningsineur::DOUBLE AS winningsineur
)
FROM stage_instant
