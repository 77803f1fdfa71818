-- uses: json_nodes
WITH paths AS (
    SELECT
        field_path,
        any_value(ancestors) AS ancestors,
        CASE
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END AS data_type
    FROM json_nodes
    WHERE kind IS NOT NULL
    GROUP BY field_path
)
SELECT field_path, data_type
FROM paths
WHERE NOT EXISTS (
    FROM paths AS above
    WHERE above.data_type = 'string' AND list_contains(paths.ancestors, above.field_path)
)
