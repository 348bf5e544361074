WITH RECURSIVE traits AS (
    SELECT customernumber, [lower(customeremail)] AS trait FROM stage_registrations
    UNION
    SELECT customernumber, [lower(givennames), lower(familyname), left(dateofbirth, 10)]
    FROM stage_registrations
),
ties AS (
    SELECT customernumber AS one, min(customernumber) OVER (PARTITION BY trait) AS other
    FROM traits WHERE customernumber IS NOT NULL AND list_count(trait) = len(trait)
),
links AS (SELECT one, other FROM ties UNION SELECT other, one FROM ties),
reached (customernumber, origin) AS (
    SELECT customernumber, customernumber FROM traits WHERE customernumber IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customernumber WHERE origin < other
)
SELECT customernumber, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customernumber
