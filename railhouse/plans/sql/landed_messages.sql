-- The landing zone shaped like a log, in which the greater text comes later.
SELECT
    0 AS msg_partition,
    row_number() OVER (ORDER BY json_value NULLS FIRST) AS msg_offset,
    message_timestamp,
    json_value
FROM landing_zone
