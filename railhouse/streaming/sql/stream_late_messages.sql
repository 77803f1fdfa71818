SELECT
    msg_partition, msg_offset, message_timestamp,
    max(message_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    date_sub('second', message_timestamp, high_mark) AS late_seconds
FROM train_messages
QUALIFY high_mark - message_timestamp > INTERVAL 1 HOUR
