SELECT msg_partition, msg_offset, message_timestamp, try(decode(msg_value)) AS json_value
FROM train_messages
