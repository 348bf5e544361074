WITH changes AS (
    SELECT *, [email, address, city, federalstate, postalcode, sovereignstate, street] AS contact
    FROM valid_customers
    WHERE tie_rank = 1
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY id ORDER BY "timestamp")
)
SELECT
    id,
    (row_number() OVER history)::INT AS version,
    email, address, city, federalstate, postalcode, sovereignstate, street,
    "timestamp" AS valid_from,
    lead("timestamp") OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY "timestamp")
