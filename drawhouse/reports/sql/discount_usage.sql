-- DuckDB's JSON reader also takes trailing commas, NaN and Infinity, so those are ruled out apart.
WITH granted AS (
    SELECT DISTINCT ticketid, lower(game) AS product, discount FROM lottery_purchases
    WHERE ticketid IS NOT NULL AND game IS NOT NULL AND discount IS NOT NULL
),
parsed AS (
    SELECT
        product,
        regexp_replace(discount, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
        json_valid(discount) AND NOT regexp_matches(skeleton, '(?i),\s*[\]}]|nan|inf') AS is_strict,
        if(is_strict, discount, '{}') AS body,
        json_type(body, '$.type') = 'VARCHAR'
            AND json_extract(body, '$.discountInMinor')::VARCHAR SIMILAR TO '-?\d{1,9}' AS is_readable
    FROM granted
)
SELECT
    product,
    if(is_readable, body ->> '$.type', NULL) AS discount_type,
    count(*) AS discounts,
    sum(if(is_readable, body ->> '$.discountInMinor', NULL)::BIGINT) / 100 AS discount_eur
FROM parsed
GROUP BY ALL
