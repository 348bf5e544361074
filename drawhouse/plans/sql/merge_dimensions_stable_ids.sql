WITH stored AS (
    SELECT 'websites' AS dimension, name, id, NULL::VARCHAR AS type FROM stored_websites
    UNION ALL SELECT 'products', name, id, type FROM stored_products
),
fed AS (
    SELECT 'websites' AS dimension, name, NULL::VARCHAR AS type FROM websites
    UNION ALL SELECT 'products', name, type FROM products
)
SELECT
    dimension,
    name,
    coalesce(
        stored.id,
        greatest(max(stored.id) OVER (PARTITION BY dimension), -1)
            + row_number() OVER (PARTITION BY dimension, stored.id ORDER BY fed.name)
    ) AS id,
    stored.id AS stored_id,
    coalesce(stored.type, fed.type) AS type,
    CASE WHEN stored.id IS NULL THEN 'new' WHEN fed.name IS NULL THEN 'unused' ELSE 'kept' END
        AS status
FROM stored FULL JOIN fed USING (dimension, name)
