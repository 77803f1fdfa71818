-- uses: checked_stop_rows
WITH reports AS (
    SELECT train_travel_id, message_timestamp, {
        'cancelled': cancelled,
        'commercial_track': commercial_track,
        'difference_in_minutes': difference_in_minutes,
        'live_estimate_time': estimated_at,
        'actual_time': actual_at
    } AS state
    FROM checked_stop_rows
    WHERE train_number IS NOT NULL AND station_short_code IS NOT NULL
        AND scheduled_time IS NOT NULL AND row_type IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY train_travel_id, message_timestamp)
),
changes AS (
    FROM reports
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY train_travel_id ORDER BY message_timestamp)
)
SELECT
    train_travel_id,
    (row_number() OVER history)::INTEGER AS change_number,
    state.*,
    message_timestamp AS valid_from,
    lead(message_timestamp) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY train_travel_id ORDER BY message_timestamp)
