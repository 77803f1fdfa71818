-- uses: checked_stop_rows, latest_train_messages
WITH stops AS (
    SELECT *, max(row_index) FILTER (actual_at IS NOT NULL)
        OVER (PARTITION BY msg_partition, msg_offset) AS reached
    FROM checked_stop_rows SEMI JOIN latest_train_messages USING (msg_partition, msg_offset)
)
SELECT
    train_number, departure_date, message_timestamp, running_currently,
    first(station_short_code) FILTER (row_index = reached) AS last_station,
    first(row_type) FILTER (row_index = reached) AS last_row_type,
    first(actual_at) FILTER (row_index = reached) AS last_actual_time,
    first(difference_in_minutes) FILTER (row_index = reached) AS delay_minutes,
    first(station_short_code ORDER BY row_index) FILTER (
        row_index > coalesce(reached, -1) AND row_type = 'ARRIVAL' AND cancelled IS NOT TRUE
    ) AS next_station
FROM stops
GROUP BY ALL
