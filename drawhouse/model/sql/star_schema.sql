-- The staged feeds, dimensions and facts, as named relations for the other statements.
stage_logins AS (
    SELECT
        -- include model/epoch_of_time_text
        AS "timestamp",
        raw."timestamp" AS datetime,
        site,
        -- include model/customer_number
        AS customernumber,
        load_date
    FROM customer_logins raw
),
stage_registrations AS (
    SELECT
        -- include model/epoch_of_time_text
        AS "timestamp",
        raw."timestamp" AS datetime,
        raw.* EXCLUDE ("timestamp", customernumber, load_date),
        -- include model/customer_number
        AS customernumber,
        load_date
    FROM customer_registrations raw
),
stage_lottery AS (
    SELECT
        timestampunix,
        CASE
            WHEN timestampunix IS NULL THEN 0
            WHEN timestampunix SIMILAR TO '[0-9]{1,14}' THEN timestampunix::BIGINT // 1000
        END AS "timestamp",
        make_timestamp("timestamp" * 1000000) AS datetime,
        site,
        -- include model/customer_number
        AS customernumber,
        currency,
        CASE WHEN amountincents SIMILAR TO '-?[0-9]{1,12}'
            THEN (amountincents::DECIMAL(14, 0) * 0.01)::DECIMAL(12, 2) END AS amountineur,
        CASE WHEN feeamountincents SIMILAR TO '-?[0-9]{1,12}'
            THEN (feeamountincents::DECIMAL(14, 0) * 0.01)::DECIMAL(12, 2) END AS feeineur,
        NULL::DECIMAL(12, 2) AS winningsineur,
        game, orderidentifier, paymentamountincents, ticketid, betindex, discount, load_date
    FROM lottery_purchases raw
),
stage_instant AS (
    SELECT
        -- include model/epoch_of_time_text
        AS "timestamp",
        raw."timestamp" AS datetime,
        sitetid,
        -- include model/customer_number
        AS customernumber,
        currency,
        gamename,
        CASE WHEN raw.priceineur SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?'
            THEN raw.priceineur::DECIMAL(12, 2) END AS priceineur,
        CASE WHEN raw.feeineur SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?'
            THEN raw.feeineur::DECIMAL(12, 2) END AS feeineur,
        CASE WHEN raw.winningsineur SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?'
            THEN raw.winningsineur::DECIMAL(12, 2) END AS winningsineur,
        ticketexternalid, aggregationkey,
        NULL::VARCHAR AS betindex, NULL::VARCHAR AS discount, load_date
    FROM instant_purchases raw
),
staged_rows AS (
    SELECT 'logins' AS feed, customernumber, site, "timestamp", load_date FROM stage_logins
    UNION ALL
    SELECT 'registrations', customernumber, site, "timestamp", load_date FROM stage_registrations
    UNION ALL
    SELECT 'lottery', customernumber, site, "timestamp", load_date FROM stage_lottery
    UNION ALL
    SELECT 'instant', customernumber, sitetid, "timestamp", load_date FROM stage_instant
),
purchases AS (
    SELECT
        'lottery' AS feed, ticketid AS ticket_id, [ticketid] AS own_key, customernumber,
        site AS website, "timestamp", lower(game) AS product, currency, amountineur AS amount,
        feeineur AS fee, winningsineur AS winnings, betindex, load_date,
        timestampunix IS NOT NULL AND orderidentifier IS NOT NULL AS has_ticket_details
    FROM stage_lottery
    UNION ALL
    SELECT
        'instant', ticketexternalid || aggregationkey, [ticketexternalid, aggregationkey],
        customernumber, sitetid, "timestamp", lower(gamename), currency, priceineur, feeineur,
        winningsineur, betindex, load_date, true
    FROM stage_instant
),
valid_customers AS (
    SELECT
        customernumber AS id, customeremail AS email, dateofbirth, familyname, givennames,
        primaryaddress_addressline AS address, primaryaddress_city AS city,
        primaryaddress_federalstate AS federalstate, primaryaddress_postalcode AS postalcode,
        primaryaddress_sovereignstate AS sovereignstate, primaryaddress_street AS street,
        "timestamp", load_date,
        row_number() OVER (
            PARTITION BY customernumber, "timestamp"
            ORDER BY email, dateofbirth, familyname, givennames, address, city, federalstate,
                postalcode, sovereignstate, street
        ) AS tie_rank
    FROM stage_registrations
    WHERE customernumber IS NOT NULL AND "timestamp" IS NOT NULL AND givennames IS NOT NULL
        AND familyname IS NOT NULL AND dateofbirth IS NOT NULL
        AND customeremail SIMILAR TO '[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}'
),
valid_bookings AS (
    SELECT * FROM purchases
    WHERE ticket_id IS NOT NULL AND customernumber IS NOT NULL AND website IS NOT NULL
        AND product IS NOT NULL AND "timestamp" IS NOT NULL
),
valid_tickets AS (
    SELECT * FROM valid_bookings WHERE has_ticket_details AND amount IS NOT NULL AND fee IS NOT NULL
),
valid_events AS (
    SELECT feed, customernumber, site AS website, "timestamp", load_date FROM staged_rows
    WHERE customernumber IS NOT NULL AND site IS NOT NULL AND "timestamp" IS NOT NULL
),
customers AS (
    SELECT * EXCLUDE ("timestamp", load_date, tie_rank) FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", tie_rank) = 1
),
websites AS (
    SELECT row_number() OVER (ORDER BY site) - 1 AS id, site AS name
    FROM staged_rows WHERE site IS NOT NULL GROUP BY site
),
tickets AS (
    SELECT ticket_id AS id, amount, fee, winnings FROM valid_tickets
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY "timestamp", amount, fee, winnings
    ) = 1
),
products AS (
    SELECT
        row_number() OVER (ORDER BY product) - 1 AS id,
        product AS name,
        if(bool_or(feed = 'lottery'), 'lottery_game', 'instant_game') AS type
    FROM purchases WHERE product IS NOT NULL GROUP BY product
),
times AS (
    SELECT DISTINCT
        "timestamp",
        make_timestamp("timestamp" * 1000000) AS moment,
        moment::DATE AS "date",
        hour(moment)::INT AS hour,
        day(moment)::INT AS day,
        week(moment)::INT AS week,
        month(moment)::INT AS month,
        year(moment)::INT AS year,
        strftime(moment, '%a') AS weekday,
        year(moment) || '-' || month(moment) AS year_month
    FROM staged_rows WHERE "timestamp" >= 1514808000
),
registrations AS (
    SELECT DISTINCT customernumber, website, "timestamp" FROM valid_events
    WHERE feed = 'registrations'
),
logins AS (
    SELECT DISTINCT customernumber, website, "timestamp" FROM valid_events WHERE feed = 'logins'
),
bookings AS (
    SELECT ticket_id, customernumber, website, "timestamp", product, currency, amount
    FROM (
        SELECT * FROM valid_bookings
        QUALIFY row_number() OVER (
            PARTITION BY own_key
            ORDER BY "timestamp", customernumber, website, product, amount, currency
        ) = 1
    )
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, customernumber, website, "timestamp"
        ORDER BY product, amount, currency
    ) = 1
),
dated_registrations AS (SELECT * FROM registrations JOIN times USING ("timestamp")),
dated_logins AS (SELECT * FROM logins JOIN times USING ("timestamp")),
dated_bookings AS (
    SELECT * EXCLUDE (id, name)
    FROM bookings JOIN times USING ("timestamp") JOIN products ON products.name = product
),
known_bookings AS (SELECT * FROM dated_bookings JOIN customers ON id = customernumber)
