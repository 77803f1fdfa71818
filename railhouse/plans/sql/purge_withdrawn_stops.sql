SELECT
    train_travel_id, train_number, departure_date, station_short_code, row_type, scheduled_time,
    message_timestamp,
    max(message_timestamp) FILTER (station_short_code IS NOT NULL)
        OVER (PARTITION BY train_number, departure_date) AS current_message
FROM standard_zone
WHERE train_number IS NOT NULL AND departure_date IS NOT NULL
QUALIFY message_timestamp < current_message
