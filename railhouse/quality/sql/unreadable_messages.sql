-- uses: parsed_messages
SELECT
    msg_partition, msg_offset, message_timestamp,
    CASE
        WHEN json_value IS NULL THEN 'no_value'
        WHEN NOT regexp_matches(json_value, '\S') THEN 'blank'
        WHEN NOT regexp_matches(json_value, '^\s*\{') THEN 'not_an_object'
        WHEN NOT json_valid(json_value) THEN 'broken_object'
        ELSE 'no_known_field'
    END AS reason,
    json_value
FROM parsed_messages
WHERE COLUMNS(* EXCLUDE (msg_partition, msg_offset, message_timestamp, json_value)) IS NULL
