-- uses: checked_stop_rows
-- The last stop row of each id in log order, converted.
SELECT
    train_travel_id, train_number, departure_day AS departure_date, operator_uic_code,
    operator_short_code, train_type, train_category, commuter_line_id, running_currently,
    train_cancelled, train_version, timetable_type, timetable_acceptance_date, message_timestamp,
    station_short_code, station_uic_code, country_code, row_type, train_stopping, commercial_stop,
    commercial_track, cancelled, scheduled_at AS scheduled_time,
    estimated_at AS live_estimate_time, estimate_source, actual_at AS actual_time,
    difference_in_minutes, causes, train_ready
FROM checked_stop_rows
QUALIFY place = max(place) OVER (PARTITION BY train_travel_id)
