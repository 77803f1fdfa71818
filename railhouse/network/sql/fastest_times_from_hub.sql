-- uses: hub, direct_journey_times
WITH RECURSIVE best (station_short_code, riding_seconds, rides) USING KEY (station_short_code) AS (
    SELECT station_short_code, 0::BIGINT, 0 FROM hub
    UNION ALL
    SELECT to_station, offer[1], offer[2]::INTEGER
    FROM (
        SELECT to_station, min([riding_seconds + fastest_seconds, best.rides + 1]) AS offer
        FROM best JOIN direct_journey_times ON from_station = station_short_code
        GROUP BY to_station
    )
    LEFT JOIN recurring.best AS known ON known.station_short_code = to_station
    WHERE known.rides IS NULL OR offer < [known.riding_seconds, known.rides]
)
SELECT * FROM best
