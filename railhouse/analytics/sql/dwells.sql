-- uses: route_rows
-- An observed arrival directly followed by the departure from that station.
SELECT
    a.train_travel_id, train_number, station_short_code, a.commercial_track,
    a.actual_time AS actual_arrival,
    b.actual_time AS actual_departure,
    date_sub('second', a.scheduled_time, b.scheduled_time) AS scheduled_seconds,
    date_sub('second', a.actual_time, b.actual_time) AS actual_seconds
FROM route_rows AS a JOIN route_rows AS b USING (train_number, departure_date, station_short_code)
WHERE b.step = a.step + 1 AND a.row_type = 'ARRIVAL' AND b.row_type = 'DEPARTURE'
    AND a.train_stopping AND b.train_stopping AND b.actual_time >= a.actual_time
    AND a.cancelled IS NOT TRUE AND b.cancelled IS NOT TRUE
