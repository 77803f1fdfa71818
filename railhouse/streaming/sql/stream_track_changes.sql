-- uses: checked_stop_rows
SELECT
    train_travel_id,
    arg_max(train_number, place) AS train_number,
    arg_max(station_short_code, place) AS station_short_code,
    arg_min(commercial_track, place) AS first_track,
    min(message_timestamp) AS first_seen,
    arg_max(commercial_track, place) AS current_track,
    max(message_timestamp) AS last_seen
FROM checked_stop_rows AS stops
WHERE stops.train_number IS NOT NULL AND stops.station_short_code IS NOT NULL
    AND scheduled_time IS NOT NULL AND row_type IS NOT NULL AND commercial_track <> ''
GROUP BY train_travel_id
HAVING first_track <> current_track
