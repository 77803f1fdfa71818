-- uses: flatten_stop_rows
SELECT
    column_name,
    total_rows,
    total_rows - filled AS missing_rows,
    missing_rows / nullif(total_rows, 0) AS missing_share,
    column_name IN (
        'train_number', 'departure_date', 'scheduled_time', 'station_short_code', 'row_type'
    ) AS is_critical
FROM (
    UNPIVOT (
        SELECT
            count(*) AS total_rows,
            count(COLUMNS(* EXCLUDE (msg_partition, msg_offset, row_index, message_timestamp)))
        FROM flatten_stop_rows
    )
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled
)
