SELECT
    feed,
    "date" AS event_date,
    count(*) AS row_count,
    count(*) FILTER (load_date - "date" IN (0, 1)) AS on_time_rows,
    count(*) FILTER (load_date - "date" > 1) AS late_rows,
    count(*) FILTER (load_date < "date") AS future_rows,
    max(load_date - "date")::INT AS max_delay_days
FROM staged_rows JOIN times USING ("timestamp")
GROUP BY ALL
