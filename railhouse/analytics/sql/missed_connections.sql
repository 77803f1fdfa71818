-- uses: route_rows
SELECT
    station_short_code,
    count(*) AS connections,
    count(*) FILTER (outcome = 'cancelled') AS cancelled_connections,
    count(*) FILTER (outcome = 'unknown') AS unknown_connections,
    count(*) FILTER (outcome = 'kept') AS kept_connections,
    count(*) FILTER (outcome = 'missed') AS missed_connections
FROM (
    SELECT station_short_code, CASE
        WHEN a.cancelled OR d.cancelled THEN 'cancelled'
        WHEN a.actual_time IS NULL OR d.actual_time IS NULL THEN 'unknown'
        WHEN d.actual_time >= a.actual_time + INTERVAL 2 MINUTE THEN 'kept'
        ELSE 'missed'
    END AS outcome
    FROM route_rows AS a JOIN route_rows AS d USING (station_short_code)
    WHERE a.row_type = 'ARRIVAL' AND d.row_type = 'DEPARTURE'
        AND a.commercial_stop AND d.commercial_stop AND a.train_number <> d.train_number
        AND d.scheduled_time >= a.scheduled_time + INTERVAL 5 MINUTE
        AND d.scheduled_time <= a.scheduled_time + INTERVAL 30 MINUTE
    QUALIFY row_number()
        OVER (PARTITION BY a.train_travel_id ORDER BY d.scheduled_time, d.train_travel_id) = 1
)
GROUP BY ALL
