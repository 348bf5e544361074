SELECT 'billing_by_year' AS report, 'all' AS series, year::VARCHAR AS label, total_bill AS value
FROM (
    -- include reports/billing_by_year
)
UNION ALL SELECT 'billing_by_month', 'all', year_month, total_bill FROM (
    -- include reports/billing_by_month
)
UNION ALL SELECT 'items_sold_by_type_month', type, month::VARCHAR, items_sold FROM (
    -- include reports/items_sold_by_type_month
)
UNION ALL SELECT 'logins_by_website_month', name, year_month, num_access FROM (
    -- include reports/logins_by_website_month
)
UNION ALL SELECT 'registrations_by_website_weekday', name, weekday, num_registrations FROM (
    -- include reports/registrations_by_website_weekday
)
UNION ALL SELECT 'billing_monthly_diff', 'all', year_month, monthly_diff FROM (
    -- include reports/billing_monthly_diff
)
