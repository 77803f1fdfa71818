-- uses: checked_stop_rows
WITH reports AS (
    SELECT
        *,
        arg_max(actual_at, place) OVER (PARTITION BY train_travel_id) AS truth,
        (epoch_us(estimated_at) - epoch_us(truth)) / 1e6 AS miss,
        (epoch_us(truth) - epoch_us(message_timestamp)) / 60e6 AS ahead
    FROM checked_stop_rows
    WHERE train_number IS NOT NULL AND station_short_code IS NOT NULL
        AND scheduled_time IS NOT NULL AND row_type IS NOT NULL
)
SELECT
    estimate_source,
    CASE WHEN ahead >= 60 THEN 60 WHEN ahead >= 15 THEN 15 WHEN ahead >= 5 THEN 5 ELSE 0 END
        AS horizon_minutes,
    count(*) AS estimates,
    avg(miss) AS mean_error_seconds,
    avg(abs(miss)) AS mean_absolute_error_seconds,
    avg((abs(miss) <= 60)::INTEGER) AS within_minute_share
FROM reports
WHERE estimated_at IS NOT NULL AND actual_at IS NULL AND ahead > 0
GROUP BY ALL
