-- Every row of the four feeds, as the list of its fields.
SELECT 'logins' AS feed, list_value(*COLUMNS(* EXCLUDE load_date)) AS fields, load_date
FROM customer_logins
UNION ALL
SELECT 'registrations', list_value(*COLUMNS(* EXCLUDE load_date)), load_date
FROM customer_registrations
UNION ALL
SELECT 'lottery', list_value(*COLUMNS(* EXCLUDE load_date)), load_date FROM lottery_purchases
UNION ALL
SELECT 'instant', list_value(*COLUMNS(* EXCLUDE load_date)), load_date FROM instant_purchases
