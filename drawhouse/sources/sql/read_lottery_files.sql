SELECT
    file_path,
    fields[list_position(header, 'timestampunix')] AS timestampunix,
    fields[list_position(header, 'site')] AS site,
    fields[list_position(header, 'customernumber')] AS customernumber,
    fields[list_position(header, 'currency')] AS currency,
    fields[list_position(header, 'amountincents')] AS amountincents,
    fields[list_position(header, 'feeamountincents')] AS feeamountincents,
    fields[list_position(header, 'game')] AS game,
    fields[list_position(header, 'orderidentifier')] AS orderidentifier,
    fields[list_position(header, 'paymentamountincents')] AS paymentamountincents,
    fields[list_position(header, 'ticketid')] AS ticketid,
    fields[list_position(header, 'betindex')] AS betindex,
    fields[list_position(header, 'discount')] AS discount
FROM data_lines
WHERE feed = 'lottery'
