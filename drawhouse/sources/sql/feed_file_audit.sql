WITH layouts (feed, expected) AS (
    VALUES
        ('logins', ['timestamp', 'site', 'customernumber']),
        ('registrations', [
            'timestamp', 'site', 'customeremail', 'dateofbirth', 'familyname', 'givennames',
            'primaryaddress_addressline', 'primaryaddress_city', 'primaryaddress_federalstate',
            'primaryaddress_postalcode', 'primaryaddress_sovereignstate', 'primaryaddress_street',
            'registrationdate', 'customernumber'
        ]),
        ('lottery', [
            'timestampunix', 'site', 'customernumber', 'currency', 'amountincents',
            'feeamountincents', 'game', 'orderidentifier', 'paymentamountincents', 'ticketid',
            'betindex', 'discount'
        ]),
        ('instant', [
            'timestamp', 'sitetid', 'customernumber', 'currency', 'gamename', 'priceineur',
            'feeineur', 'winningsineur', 'ticketexternalid', 'aggregationkey'
        ])
)
SELECT
    file_path,
    feed,
    CASE
        WHEN feed IS NULL THEN NULL
        WHEN header = expected THEN 'ok'
        WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS header_status,
    count(*) FILTER (NOT is_blank AND line_no > header_no) AS data_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND len(fields) < len(header)) AS short_lines,
    count(*) FILTER (NOT is_blank AND len(fields) > len(header)) AS long_lines
FROM split_lines
LEFT JOIN header_lines USING (file_path)
LEFT JOIN layouts USING (feed)
GROUP BY ALL
