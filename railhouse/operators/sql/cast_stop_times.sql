-- uses: checked_stop_rows
SELECT
    msg_partition, msg_offset, row_index,
    departure_day AS departure_date,
    scheduled_at AS scheduled_time,
    estimated_at AS live_estimate_time,
    actual_at AS actual_time,
    bad_date::INTEGER
        + (stops.scheduled_time IS NOT NULL AND scheduled_at IS NULL)::INTEGER
        + (stops.live_estimate_time IS NOT NULL AND estimated_at IS NULL)::INTEGER
        + (stops.actual_time IS NOT NULL AND actual_at IS NULL)::INTEGER AS lost_values
FROM checked_stop_rows AS stops
