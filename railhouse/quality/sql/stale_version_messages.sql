-- uses: parse_train_messages
SELECT
    msg_partition, msg_offset, message_timestamp, train_number, departure_date, train_version,
    max(train_version) OVER (
        PARTITION BY train_number, departure_date ORDER BY message_timestamp
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS newest_version
FROM parse_train_messages
WHERE train_number IS NOT NULL AND departure_date IS NOT NULL
QUALIFY train_version < newest_version
