SELECT * REPLACE (
    amountineur::DOUBLE AS amountineur,
    feeineur::DOUBLE AS feeineur,
    winningsineur::DOUBLE AS winningsineur
)
FROM stage_lottery
