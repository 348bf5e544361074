SELECT
    * EXCLUDE ("timestamp", load_date, tie_rank),
    "timestamp" AS as_of,
    min(CASE WHEN load_date < '2019-07-01' THEN 1 WHEN load_date < '2020-01-01' THEN 2 ELSE 3 END)
        OVER (PARTITION BY id) AS inserted_run
FROM valid_customers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, tie_rank) = 1
