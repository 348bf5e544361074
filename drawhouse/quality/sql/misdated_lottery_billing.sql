WITH undated AS MATERIALIZED (
    SELECT ticketid, site, amountineur, load_date, timestampunix::BIGINT AS seconds
    FROM stage_lottery
    WHERE "timestamp" < 1514808000 AND ticketid IS NOT NULL AND customernumber IS NOT NULL
        AND site IS NOT NULL AND game IS NOT NULL
),
misdated AS (
    SELECT site, amountineur, make_timestamp(seconds * 1000000) AS moment
    FROM undated
    WHERE seconds >= 1514808000 AND seconds < epoch(load_date + 1)
    QUALIFY row_number() OVER (PARTITION BY ticketid ORDER BY seconds, site, amountineur) = 1
)
SELECT
    site AS website, year(moment)::INT AS year, month(moment)::INT AS month, count(*) AS tickets,
    coalesce(sum(amountineur), 0)::DOUBLE AS total_bill
FROM misdated GROUP BY ALL
