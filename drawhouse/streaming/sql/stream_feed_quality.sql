WITH delivered AS (SELECT feed, load_date, count(*) AS row_count FROM staged_rows GROUP BY ALL),
accepted AS (
    SELECT feed, load_date, count(*) AS sound_rows FROM valid_bookings GROUP BY ALL
    UNION ALL
    SELECT feed, load_date, count(*) FROM valid_events
    WHERE feed IN ('logins', 'registrations') GROUP BY ALL
)
SELECT
    feed, load_date, row_count,
    row_count - coalesce(sound_rows, 0) AS rejected_rows,
    rejected_rows / row_count AS reject_rate
FROM delivered LEFT JOIN accepted USING (feed, load_date)
