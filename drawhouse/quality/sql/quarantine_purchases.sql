WITH inspected AS (
    SELECT
        'lottery' AS feed, ticketid AS ticket_id, customernumber, load_date, site, game,
        timestampunix SIMILAR TO '[0-9]{1,14}' AS has_ticket_time,
        coalesce(has_ticket_time, true) AS has_booking_time,
        amountincents SIMILAR TO '-?[0-9]{1,12}' AS has_amount,
        feeamountincents SIMILAR TO '-?[0-9]{1,12}' AS has_fee,
        orderidentifier IS NOT NULL AS has_order
    FROM lottery_purchases
    UNION ALL
    SELECT
        'instant', ticketexternalid || aggregationkey, customernumber, load_date, sitetid, gamename,
        -- include model/epoch_of_time_text
        IS NOT NULL AS has_time,
        has_time,
        priceineur SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?',
        feeineur SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?',
        true
    FROM instant_purchases raw
)
SELECT
    feed, ticket_id, customernumber, load_date,
    concat_ws(
        ',',
        if(ticket_id IS NULL, 'ticket', NULL),
        if(has_ticket_time, NULL, 'time'),
        if(site IS NULL, 'site', NULL),
        if(customernumber SIMILAR TO '[0-9]{1,18}', NULL, 'customer'),
        if(game IS NULL, 'game', NULL),
        if(has_amount, NULL, 'amount'),
        if(has_fee, NULL, 'fee'),
        if(has_order, NULL, 'order')
    ) AS reasons,
    has_booking_time AND NOT regexp_matches(reasons, 'ticket|site|customer|game') AS bookable
FROM inspected
WHERE reasons <> ''
