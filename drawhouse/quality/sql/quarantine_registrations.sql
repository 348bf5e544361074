SELECT
    "timestamp", site, customernumber, customeremail, load_date,
    concat_ws(
        ',',
        if(customernumber IS NULL, 'missing_customernumber', NULL),
        if(customernumber NOT SIMILAR TO '[0-9]{1,18}', 'bad_customernumber', NULL),
        if(customeremail IS NULL, 'missing_email', NULL),
        if(customeremail NOT SIMILAR TO '[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}', 'bad_email', NULL),
        if(givennames IS NULL, 'missing_givennames', NULL),
        if(familyname IS NULL, 'missing_familyname', NULL),
        if(dateofbirth IS NULL, 'missing_dateofbirth', NULL),
        if(
            -- include model/epoch_of_time_text
            IS NULL, 'bad_timestamp', NULL
        )
    ) AS reasons
FROM customer_registrations raw
WHERE reasons <> ''
