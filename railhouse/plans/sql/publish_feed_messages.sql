-- uses: response_elements as messages, parsed_messages
SELECT
    msg_partition AS fetch_id, msg_offset::INTEGER AS element_index, message_timestamp, json_value,
    train_number, train_version, len(timetable)::INTEGER AS stop_count
FROM parsed_messages
