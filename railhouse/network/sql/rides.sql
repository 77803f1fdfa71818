-- uses: route_rows
-- A departure and any later arrival of the run elsewhere, both open to passengers.
SELECT
    train_number,
    departure_date,
    a.station_short_code AS from_station,
    b.station_short_code AS to_station,
    a.scheduled_time AS departs,
    b.scheduled_time AS arrives
FROM route_rows AS a JOIN route_rows AS b USING (train_number, departure_date)
WHERE a.step < b.step AND a.row_type = 'DEPARTURE' AND b.row_type = 'ARRIVAL'
    AND a.station_short_code <> b.station_short_code
    AND a.commercial_stop AND b.commercial_stop
    AND a.cancelled IS NOT TRUE AND b.cancelled IS NOT TRUE
