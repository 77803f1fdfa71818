-- uses: parsed_messages
SELECT
    msg_partition, msg_offset, row_index::INTEGER AS row_index,
    train_number, departure_date, operator_uic_code, operator_short_code, train_type,
    train_category, commuter_line_id, running_currently, train_cancelled, train_version,
    timetable_type, timetable_acceptance_date, message_timestamp,
    stop ->> 'stationShortCode' AS station_short_code,
    try_cast(regexp_extract(stop -> 'stationUICCode', '^-?\d+$') AS BIGINT) AS station_uic_code,
    stop ->> 'countryCode' AS country_code,
    stop ->> 'type' AS row_type,
    try_cast(regexp_extract(stop -> 'trainStopping', '^(true|false)$') AS BOOLEAN)
        AS train_stopping,
    try_cast(regexp_extract(stop -> 'commercialStop', '^(true|false)$') AS BOOLEAN)
        AS commercial_stop,
    stop ->> 'commercialTrack' AS commercial_track,
    try_cast(regexp_extract(stop -> 'cancelled', '^(true|false)$') AS BOOLEAN) AS cancelled,
    stop ->> 'scheduledTime' AS scheduled_time,
    stop ->> 'liveEstimateTime' AS live_estimate_time,
    stop ->> 'estimateSource' AS estimate_source,
    stop ->> 'actualTime' AS actual_time,
    try_cast(regexp_extract(stop -> 'differenceInMinutes', '^-?\d+$') AS BIGINT)
        AS difference_in_minutes,
    CASE WHEN json_type(stop, '$.causes') = 'ARRAY' THEN [
        CASE WHEN json_type(cause) = 'OBJECT' THEN {
            'category_code': cause ->> 'categoryCode',
            'detailed_category_code': cause ->> 'detailedCategoryCode',
            'category_code_id':
                try_cast(regexp_extract(cause -> 'categoryCodeId', '^-?\d+$') AS BIGINT),
            'detailed_category_code_id':
                try_cast(regexp_extract(cause -> 'detailedCategoryCodeId', '^-?\d+$') AS BIGINT)
        } END
        FOR cause IN json_extract(stop, '$.causes[*]')
    ] END AS causes,
    CASE WHEN json_type(stop, '$.trainReady') = 'OBJECT' THEN {
        'ready_source': stop ->> '$.trainReady.source',
        'accepted':
            try_cast(regexp_extract(stop -> '$.trainReady.accepted', '^(true|false)$') AS BOOLEAN),
        'ready_timestamp': stop ->> '$.trainReady.timestamp'
    } END AS train_ready
FROM (
    SELECT * EXCLUDE (stops), unnest(stops) AS stop, unnest(range(len(stops))) AS row_index
    FROM (
        SELECT
            * EXCLUDE (json_value, timetable),
            CASE WHEN len(timetable) > 0 THEN timetable ELSE [NULL] END AS stops
        FROM parsed_messages
    )
)
