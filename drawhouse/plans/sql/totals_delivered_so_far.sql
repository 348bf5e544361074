-- The totals of a full load of the rows delivered before the day in the relation cut_off.
WITH customer_logins AS (FROM customer_logins WHERE load_date < (FROM cut_off)),
customer_registrations AS (FROM customer_registrations WHERE load_date < (FROM cut_off)),
lottery_purchases AS (FROM lottery_purchases WHERE load_date < (FROM cut_off)),
instant_purchases AS (FROM instant_purchases WHERE load_date < (FROM cut_off)),
-- include model/star_schema
-- include plans/warehouse_full_load
