-- uses: scan_log_messages
-- Every value, at any depth, of every message that is a JSON object.
WITH RECURSIVE nodes AS (
    SELECT
        msg_partition, msg_offset, message_timestamp,
        []::VARCHAR[] AS ancestors, '' AS field_path, try_cast(json_value AS JSON) AS node
    FROM scan_log_messages
    WHERE json_type(try_cast(json_value AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT
        msg_partition, msg_offset, message_timestamp,
        list_append(ancestors, field_path),
        CASE
            WHEN json_type(node) = 'ARRAY' THEN field_path || '[]'
            WHEN len(ancestors) = 0 THEN child.key
            ELSE field_path || '.' || child.key
        END,
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    * EXCLUDE (node),
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'NULL' THEN NULL
        WHEN 'OBJECT' THEN 'struct'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'double'
        ELSE if(try_cast(node AS BIGINT) IS NULL, 'double', 'bigint')
    END AS kind
FROM nodes
WHERE len(ancestors) > 0
