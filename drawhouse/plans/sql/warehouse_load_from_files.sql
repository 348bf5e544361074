-- The parsed files take the place of the four feed tables.
WITH customer_logins AS (
    SELECT
        fields[list_position(header, 'timestamp')] AS "timestamp",
        fields[list_position(header, 'site')] AS site,
        fields[list_position(header, 'customernumber')] AS customernumber,
        NULL::DATE AS load_date
    FROM data_lines
    WHERE feed = 'logins'
),
customer_registrations AS (
    SELECT * EXCLUDE (file_path), NULL::DATE AS load_date FROM (
        -- include sources/read_registration_files
    )
),
lottery_purchases AS (
    SELECT * EXCLUDE (file_path), NULL::DATE AS load_date FROM (
        -- include sources/read_lottery_files
    )
),
instant_purchases AS (
    SELECT
        fields[list_position(header, 'timestamp')] AS "timestamp",
        fields[list_position(header, 'sitetid')] AS sitetid,
        fields[list_position(header, 'customernumber')] AS customernumber,
        fields[list_position(header, 'currency')] AS currency,
        fields[list_position(header, 'gamename')] AS gamename,
        fields[list_position(header, 'priceineur')] AS priceineur,
        fields[list_position(header, 'feeineur')] AS feeineur,
        fields[list_position(header, 'winningsineur')] AS winningsineur,
        fields[list_position(header, 'ticketexternalid')] AS ticketexternalid,
        fields[list_position(header, 'aggregationkey')] AS aggregationkey,
        NULL::DATE AS load_date
    FROM data_lines
    WHERE feed = 'instant'
),
-- include model/star_schema
-- include plans/warehouse_full_load
