-- uses: dwells
SELECT * EXCLUDE (scheduled_seconds, actual_seconds), max(actual_departure) OVER (
    PARTITION BY station_short_code, commercial_track ORDER BY actual_arrival, train_travel_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS occupied_until
FROM dwells
WHERE commercial_track <> ''
QUALIFY actual_arrival < occupied_until
