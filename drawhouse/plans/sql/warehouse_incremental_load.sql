(
    WITH cut_off AS (SELECT DATE '2019-07-01')
    SELECT 1 AS run, * FROM (
        -- include plans/totals_delivered_so_far
    )
)
UNION ALL
(
    WITH cut_off AS (SELECT DATE '2020-01-01')
    SELECT 2, * FROM (
        -- include plans/totals_delivered_so_far
    )
)
UNION ALL
SELECT 3, * FROM (
    -- include plans/warehouse_full_load
)
