-- uses: flatten_stop_rows, date_format_errors, timestamp_format_errors
WITH filled AS (
    UNPIVOT (
        SELECT count(COLUMNS([
            'departure_date', 'timetable_acceptance_date', 'scheduled_time', 'live_estimate_time',
            'actual_time', 'ready_timestamp'
        ]))
        FROM (SELECT *, train_ready.ready_timestamp FROM flatten_stop_rows)
    ) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
),
errors AS (
    SELECT 'departure_date' AS column_name, row_count FROM date_format_errors
    UNION ALL
    SELECT field_name, row_count FROM timestamp_format_errors WHERE verdict = 'malformed'
)
SELECT
    column_name,
    if(column_name = 'departure_date', 'yyyy-MM-dd', 'yyyy-MM-dd''T''HH:mm:ss.SSSX') AS pattern,
    filled_rows,
    coalesce(sum(row_count), 0)::BIGINT AS format_errors
FROM filled LEFT JOIN errors USING (column_name)
GROUP BY ALL
