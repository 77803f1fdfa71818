-- The usable rows of each run's newest message, numbered along the route.
SELECT
    *,
    CASE WHEN actual_time IS NOT NULL THEN difference_in_minutes END AS delay,
    row_number() OVER (
        PARTITION BY train_number, departure_date
        ORDER BY scheduled_time, row_type = 'DEPARTURE', train_travel_id
    ) AS step
FROM (
    FROM standard_zone
    WHERE train_number IS NOT NULL AND departure_date IS NOT NULL
        AND station_short_code IS NOT NULL AND scheduled_time IS NOT NULL
        AND row_type IN ('ARRIVAL', 'DEPARTURE')
    QUALIFY message_timestamp
        = max(message_timestamp) OVER (PARTITION BY train_number, departure_date)
)
