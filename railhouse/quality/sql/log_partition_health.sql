SELECT
    msg_partition,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(msg_key) AS keyed_messages,
    max(message_timestamp) AS newest_message
FROM (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
            AS skipped
    FROM train_messages
)
GROUP BY msg_partition
