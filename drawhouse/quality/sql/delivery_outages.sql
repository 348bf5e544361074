WITH days AS (
    SELECT
        feed, site, "date",
        count(*) FILTER (load_date - "date" IN (0, 1)) AS fresh, count(*) AS all_rows
    FROM staged_rows JOIN times USING ("timestamp")
    WHERE site IS NOT NULL GROUP BY ALL
),
served AS (FROM days WHERE fresh > 0),
sources AS (
    SELECT
        feed, site, min("date") AS first_day, count(*) AS served_days, sum(fresh) AS fresh_rows,
        max(max("date")) OVER (PARTITION BY feed) + 1 AS end_day
    FROM served GROUP BY feed, site
),
gaps AS (
    SELECT
        earlier.feed, earlier.site, earlier."date" + 1 AS silent_from, min(later."date") AS resumed
    FROM served earlier
    LEFT JOIN served later
        ON later.feed = earlier.feed AND later.site = earlier.site AND later."date" > earlier."date"
    GROUP BY ALL
),
silences AS (
    SELECT
        *, (coalesce(resumed, end_day) - silent_from)::INT AS silent_days,
        end_day - first_day - silent_days AS other_days
    FROM gaps JOIN sources USING (feed, site)
)
SELECT
    feed, site AS website, silent_from, silent_days, resumed IS NULL AS is_open,
    silent_days * fresh_rows / greatest(other_days, silent_days) AS expected_rows,
    (
        SELECT coalesce(sum(all_rows), 0)::BIGINT FROM days
        WHERE days.feed = silences.feed AND days.site = silences.site
            AND "date" - silent_from BETWEEN 0 AND silent_days - 1
    ) AS recovered_rows,
    round((
        lgamma(other_days + silent_days + 1) - lgamma(other_days + silent_days - served_days + 1)
        - lgamma(other_days + 1) + lgamma(other_days - served_days + 1)
    ) / ln(10), 2) AS strength
FROM silences
WHERE silent_days > 0
