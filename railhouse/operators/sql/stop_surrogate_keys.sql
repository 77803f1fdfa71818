-- uses: checked_stop_rows
SELECT
    train_travel_id,
    key_text,
    count(*) AS row_count,
    count(DISTINCT (train_number, station_short_code, scheduled_time, row_type)) AS natural_keys,
    count(DISTINCT departure_date) AS departure_dates
FROM checked_stop_rows
GROUP BY ALL
