WITH usual AS (
    SELECT station_short_code, station_uic_code AS usual_code
    FROM standard_zone
    WHERE station_uic_code IS NOT NULL
    GROUP BY station_short_code, station_uic_code
    QUALIFY row_number()
        OVER (PARTITION BY station_short_code ORDER BY count(*) DESC, station_uic_code) = 1
),
checks AS (
    SELECT train_travel_id, unnest([
        CASE WHEN train_number IS NULL OR station_short_code IS NULL
            OR scheduled_time IS NULL OR row_type IS NULL THEN 'incomplete_key' END,
        CASE WHEN row_type NOT IN ('ARRIVAL', 'DEPARTURE') THEN 'unknown_type' END,
        CASE WHEN abs(
            epoch_us(actual_time) - epoch_us(scheduled_time)
                - difference_in_minutes::HUGEINT * 60000000
        ) > 60000000 THEN 'delay_mismatch' END,
        CASE WHEN actual_time > message_timestamp THEN 'actual_in_future' END,
        CASE WHEN station_uic_code <> usual_code THEN 'station_code_conflict' END
    ]) AS problem, train_number, station_short_code
    FROM standard_zone LEFT JOIN usual USING (station_short_code)
)
SELECT * FROM checks WHERE problem IS NOT NULL
