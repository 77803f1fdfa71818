-- uses: flatten_stop_rows
-- Stop rows with their id, their place in log order, and each date or time checked and converted.
WITH texts AS (
    SELECT DISTINCT unnest([scheduled_time, live_estimate_time, actual_time]) AS text
    FROM flatten_stop_rows
),
times AS (
    SELECT
        text,
        try_cast(regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3})'
                || '(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))$',
            1
        ) AS TIMESTAMP) AS local_time,
        CASE WHEN text LIKE '%Z' THEN local_time END AS converted
    FROM texts
    WHERE text NOT LIKE '0000%'
)
SELECT
    stops.*,
    concat_ws('_', train_number, station_short_code, scheduled_time, row_type) AS key_text,
    sha1(key_text) AS train_travel_id,
    row_number() OVER (ORDER BY message_timestamp, msg_partition, msg_offset, row_index) AS place,
    CASE WHEN departure_date NOT LIKE '0000%'
        THEN try_cast(regexp_extract(departure_date, '^\d{4}-\d\d-\d\d$') AS DATE)
    END AS departure_day,
    scheduled.converted AS scheduled_at,
    estimated.converted AS estimated_at,
    actual.converted AS actual_at,
    departure_date IS NOT NULL AND departure_day IS NULL AS bad_date,
    scheduled_time IS NOT NULL AND scheduled.local_time IS NULL AS bad_time
FROM flatten_stop_rows AS stops
LEFT JOIN times AS scheduled ON scheduled.text = scheduled_time
LEFT JOIN times AS estimated ON estimated.text = live_estimate_time
LEFT JOIN times AS actual ON actual.text = actual_time
