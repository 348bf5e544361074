WITH visitors AS (
    SELECT website, customernumber, year, month, year * 12 + month AS month_no, count(*) AS logins
    FROM dated_logins
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        month_no = min(month_no) OVER (PARTITION BY website, customernumber) AS is_new,
        EXISTS (
            FROM visitors other
            WHERE other.website = v.website AND other.customernumber = v.customernumber
                AND other.month_no = v.month_no - 1
        ) AS is_retained,
        (
            SELECT count(*) FROM visitors other
            WHERE other.website = v.website AND other.month_no = v.month_no - 1
        ) AS active_before
    FROM visitors v
)
SELECT
    website, year, month,
    sum(logins)::BIGINT AS logins,
    count(*) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_retained) AS retained_customers,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_customers,
    count(*) - max(active_before) AS active_change
FROM judged
GROUP BY ALL
