-- uses: parse_train_messages
SELECT
    train_number, departure_date, msg_partition, msg_offset, message_timestamp, train_version,
    running_currently, train_cancelled, stop_count, count(*) OVER run AS message_count
FROM parse_train_messages
WHERE train_number IS NOT NULL AND departure_date IS NOT NULL
WINDOW run AS (PARTITION BY train_number, departure_date)
QUALIFY row_number()
    OVER (run ORDER BY message_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
