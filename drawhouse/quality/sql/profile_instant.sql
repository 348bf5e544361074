SELECT
    count(*) AS row_count,
    10 AS column_count,
    count(*) - count("timestamp") AS null_timestamp,
    count(*) - count(sitetid) AS null_sitetid,
    count(*) - count(customernumber) AS null_customernumber,
    count(*) - count(gamename) AS null_gamename,
    count(*) - count(priceineur) AS null_priceineur,
    count(*) - count(feeineur) AS null_feeineur,
    count(*) - count(ticketexternalid) AS null_ticketexternalid,
    (SELECT count(*) FROM stage_instant WHERE priceineur < 0) AS negative_priceineur,
    (SELECT count(*) FROM stage_instant WHERE feeineur < 0) AS negative_feeineur,
    (SELECT count(*) FROM stage_instant WHERE winningsineur < 0) AS negative_winningsineur
FROM instant_purchases
