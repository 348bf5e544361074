-- The rows of the relation listed_rows, which has feed and fields, with the reasons to reject them.
SELECT
    * EXCLUDE ("timestamp", has_time),
    CASE feed
        WHEN 'logins' THEN concat_ws(
            ',',
            if(has_time, NULL, 'time'),
            if(fields[2] IS NULL, 'site', NULL),
            if(fields[3] SIMILAR TO '[0-9]{1,18}', NULL, 'customer')
        )
        WHEN 'registrations' THEN concat_ws(
            ',',
            if(fields[14] IS NULL, 'missing_customernumber', NULL),
            if(fields[14] NOT SIMILAR TO '[0-9]{1,18}', 'bad_customernumber', NULL),
            if(fields[3] IS NULL, 'missing_email', NULL),
            if(fields[3] NOT SIMILAR TO '[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}', 'bad_email', NULL),
            if(fields[6] IS NULL, 'missing_givennames', NULL),
            if(fields[5] IS NULL, 'missing_familyname', NULL),
            if(fields[4] IS NULL, 'missing_dateofbirth', NULL),
            if(has_time, NULL, 'bad_timestamp')
        )
        WHEN 'lottery' THEN concat_ws(
            ',',
            if(fields[10] IS NULL, 'ticket', NULL),
            if(fields[1] SIMILAR TO '[0-9]{1,14}', NULL, 'time'),
            if(fields[2] IS NULL, 'site', NULL),
            if(fields[3] SIMILAR TO '[0-9]{1,18}', NULL, 'customer'),
            if(fields[7] IS NULL, 'game', NULL),
            if(fields[5] SIMILAR TO '-?[0-9]{1,12}', NULL, 'amount'),
            if(fields[6] SIMILAR TO '-?[0-9]{1,12}', NULL, 'fee'),
            if(fields[8] IS NULL, 'order', NULL)
        )
        WHEN 'instant' THEN concat_ws(
            ',',
            if(fields[9] || fields[10] IS NULL, 'ticket', NULL),
            if(has_time, NULL, 'time'),
            if(fields[2] IS NULL, 'site', NULL),
            if(fields[3] SIMILAR TO '[0-9]{1,18}', NULL, 'customer'),
            if(fields[5] IS NULL, 'game', NULL),
            if(fields[6] SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?', NULL, 'amount'),
            if(fields[7] SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?', NULL, 'fee')
        )
    END AS reasons
FROM (
    SELECT
        *,
        -- include model/epoch_of_time_text
        IS NOT NULL AS has_time
    FROM (SELECT *, fields[1] AS "timestamp" FROM listed_rows) raw
)
