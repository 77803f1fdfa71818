-- uses: hub, rides
WITH RECURSIVE reached AS (
    SELECT departure_date, to_station AS station_short_code, arrives AS arrival
    FROM rides JOIN hub ON from_station = station_short_code
    WHERE departs >= departure_date + INTERVAL 4 HOUR
    UNION
    SELECT departure_date, to_station, arrives
    FROM reached JOIN rides USING (departure_date)
    WHERE from_station = station_short_code AND departs >= arrival + INTERVAL 5 MINUTE
)
SELECT departure_date, station_short_code, min(arrival) AS earliest_arrival
FROM reached ANTI JOIN hub USING (station_short_code)
GROUP BY ALL
