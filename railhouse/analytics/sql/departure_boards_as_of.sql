-- uses: checked_stop_rows
WITH known AS (
    SELECT *, coalesce(estimated_at, scheduled_at) AS expected_time
    FROM checked_stop_rows
    WHERE message_timestamp <= TIMESTAMP '2024-04-02 05:00:00'
    QUALIFY place = max(place) OVER (PARTITION BY train_travel_id)
)
SELECT
    station_short_code,
    (row_number() OVER board)::INTEGER AS board_position,
    train_travel_id, train_number, scheduled_at AS scheduled_time, expected_time,
    commercial_track, cancelled
FROM known
WHERE row_type = 'DEPARTURE' AND commercial_stop AND station_short_code IS NOT NULL
    AND scheduled_at IS NOT NULL AND actual_at IS NULL
    AND expected_time >= TIMESTAMP '2024-04-02 05:00:00'
WINDOW board AS (PARTITION BY station_short_code ORDER BY expected_time, train_travel_id)
QUALIFY board_position <= 5
