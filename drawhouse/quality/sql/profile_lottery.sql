SELECT
    count(*) AS row_count,
    12 AS column_count,
    count(*) - count(timestampunix) AS null_timestampunix,
    count(*) - count(site) AS null_site,
    count(*) - count(customernumber) AS null_customernumber,
    count(*) - count(amountincents) AS null_amountincents,
    count(*) - count(feeamountincents) AS null_feeamountincents,
    count(*) - count(game) AS null_game,
    count(*) - count(orderidentifier) AS null_orderidentifier,
    count(*) - count(ticketid) AS null_ticketid,
    count(*) FILTER (amountincents SIMILAR TO '-\d{1,12}' AND amountincents NOT SIMILAR TO '-0+')
        AS negative_amountincents,
    count(*) FILTER (
        feeamountincents SIMILAR TO '-\d{1,12}' AND feeamountincents NOT SIMILAR TO '-0+'
    ) AS negative_feeamountincents,
    count(*) FILTER (
        paymentamountincents SIMILAR TO '-\d{1,12}' AND paymentamountincents NOT SIMILAR TO '-0+'
    ) AS negative_paymentamountincents
FROM lottery_purchases
