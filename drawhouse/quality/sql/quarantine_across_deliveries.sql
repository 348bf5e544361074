WITH listed_rows AS (
    -- include quality/feed_rows
),
inspected AS (
    -- include quality/rows_with_reasons
),
runs (run, new_from, up_to) AS (
    VALUES
        (1, DATE '-infinity', DATE '2019-07-01'),
        (2, DATE '2019-07-01', DATE '2020-01-01'),
        (3, DATE '2020-01-01', DATE 'infinity')
)
SELECT
    run, feed, reasons, count(*) AS held_rows,
    count(*) FILTER (load_date >= new_from) AS added_rows,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM inspected JOIN runs ON load_date < up_to
WHERE reasons <> ''
GROUP BY ALL
