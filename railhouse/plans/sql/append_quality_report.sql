-- uses: checked_stop_rows
SELECT
    count(*) AS total_train_travel_records,
    count(*) - count(train_number) AS missing_train_number,
    count(*) - count(departure_date) AS missing_departure_date,
    count(*) - count(scheduled_time) AS missing_scheduled_time,
    count(*) - count(station_short_code) AS missing_station_short_code,
    count(*) - count(row_type) AS missing_row_type,
    count(*) FILTER (occurrence = 2) AS duplicate_records,
    count(*) FILTER (bad_date) AS departure_date_format_errors,
    count(*) FILTER (bad_time) AS scheduled_time_format_errors,
    (SELECT count(*) + 1 FROM quality_zone) AS reports_stored
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY train_number, station_short_code, scheduled_time, row_type
    ) AS occurrence
    FROM checked_stop_rows
)
