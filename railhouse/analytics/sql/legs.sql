-- uses: route_rows
-- A departure directly followed by an arrival elsewhere.
SELECT
    a.train_travel_id, train_number, departure_date,
    a.station_short_code AS from_station,
    b.station_short_code AS to_station,
    date_sub('second', a.scheduled_time, b.scheduled_time) AS scheduled_seconds,
    date_sub('second', a.actual_time, b.actual_time) AS actual_seconds,
    b.delay - a.delay AS delay_gained,
    b.actual_time AS arrived_at,
    b.delay AS arrival_delay
FROM route_rows AS a JOIN route_rows AS b USING (train_number, departure_date)
WHERE b.step = a.step + 1 AND a.row_type = 'DEPARTURE' AND b.row_type = 'ARRIVAL'
    AND a.station_short_code <> b.station_short_code
    AND a.cancelled IS NOT TRUE AND b.cancelled IS NOT TRUE
