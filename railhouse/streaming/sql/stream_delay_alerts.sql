-- uses: checked_stop_rows
SELECT
    train_number,
    departure_date,
    min(message_timestamp) AS alert_time,
    first(station_short_code ORDER BY place) AS station_short_code,
    first(difference_in_minutes ORDER BY place) AS first_delay,
    max(difference_in_minutes) AS worst_delay
FROM checked_stop_rows
WHERE train_number IS NOT NULL AND departure_date IS NOT NULL
    AND actual_at IS NOT NULL AND difference_in_minutes > 5
GROUP BY ALL
