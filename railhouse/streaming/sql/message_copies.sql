-- uses: parse_train_messages
-- Every copy of every value. Dropping resent messages must leave one of them per content_sha1.
SELECT
    sha1(msg_value) AS content_sha1, octet_length(msg_value)::INTEGER AS byte_length,
    train_number, train_version, msg_partition, msg_offset, message_timestamp
FROM train_messages JOIN parse_train_messages USING (msg_partition, msg_offset, message_timestamp)
WHERE msg_value IS NOT NULL
