-- uses: route_rows
WITH timed AS (
    SELECT
        train_number, departure_date, step, station_short_code,
        floor((epoch_us(scheduled_time) - epoch_us(departure_date)) / 1000000)::BIGINT AS seconds,
        coalesce(
            row_type = 'ARRIVAL' AND lead(row_type) OVER route = 'DEPARTURE'
                AND lead(station_short_code) OVER route = station_short_code,
            false
        ) AS goes_on
    FROM route_rows
    WHERE commercial_stop
    WINDOW route AS (PARTITION BY train_number, departure_date ORDER BY step)
),
calls AS (
    SELECT *, if(goes_on, lead(seconds) OVER route, seconds) AS leaves
    FROM timed
    WINDOW route AS (PARTITION BY train_number, departure_date ORDER BY step)
    QUALIFY NOT coalesce(lag(goes_on) OVER route, false)
),
runs AS (
    SELECT
        train_number, departure_date,
        list({'station': station_short_code, 'arrives': seconds, 'leaves': leaves} ORDER BY step)
            AS stops
    FROM calls
    GROUP BY ALL
    HAVING count(*) >= 2
),
trips AS (
    SELECT
        train_number, stops, min(departure_date) AS first_date,
        string_agg(departure_date::VARCHAR, ',' ORDER BY departure_date) AS service_dates
    FROM runs
    GROUP BY ALL
)
SELECT
    train_number, first_date, place::INTEGER AS stop_sequence, stop.station AS station_short_code,
    stop.arrives AS arrival_seconds, stop.leaves AS departure_seconds, service_dates
FROM (SELECT *, unnest(stops) AS stop, generate_subscripts(stops, 1) AS place FROM trips)
