-- uses: checked_stop_rows
SELECT
    msg_partition, msg_offset, row_index, message_timestamp, train_number,
    concat_ws(
        ',',
        CASE WHEN train_number IS NULL THEN 'missing_train_number' END,
        CASE WHEN departure_date IS NULL THEN 'missing_departure_date' END,
        CASE WHEN scheduled_time IS NULL THEN 'missing_scheduled_time' END,
        CASE WHEN station_short_code IS NULL THEN 'missing_station_short_code' END,
        CASE WHEN row_type IS NULL THEN 'missing_row_type' END,
        CASE WHEN bad_date THEN 'bad_departure_date' END,
        CASE WHEN bad_time THEN 'bad_scheduled_time' END
    ) AS reasons
FROM checked_stop_rows
WHERE reasons <> ''
