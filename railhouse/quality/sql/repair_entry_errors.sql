-- uses: checked_stop_rows
WITH parts AS (
    SELECT
        *,
        regexp_extract(trim(departure_date, ' '), '^(\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4})$')
            AS day_text,
        regexp_extract(
            trim(scheduled_time, ' '),
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,3})?)'
                || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?$',
            ['clock', 'sign', 'hh', 'mm']
        ) AS part
    FROM checked_stop_rows
),
repaired AS (
    SELECT
        *,
        CASE WHEN day_text NOT LIKE '%0000%'
            THEN try_strptime(day_text, ['%Y-%m-%d', '%d.%m.%Y'])::DATE
        END AS new_date,
        nullif(upper(trim(station_short_code, ' ')), '') AS new_station,
        nullif(upper(trim(row_type, ' ')), '') AS new_type,
        coalesce(try_cast(part.hh AS INTEGER), 0) * 60 + coalesce(try_cast(part.mm AS INTEGER), 0)
            AS shift,
        CASE WHEN shift <= 18 * 60 AND part.clock NOT LIKE '0000%'
            THEN try_cast(part.clock AS TIMESTAMP) - to_minutes(if(part.sign = '-', -shift, shift))
        END AS new_time
    FROM parts
)
SELECT
    msg_partition, msg_offset, row_index, train_number, new_date AS departure_date,
    new_station AS station_short_code, new_type AS row_type, new_time AS scheduled_time
FROM repaired
WHERE new_station IS DISTINCT FROM repaired.station_short_code
    OR new_type IS DISTINCT FROM repaired.row_type
    OR (new_date IS NOT NULL AND departure_day IS NULL)
    OR (new_time IS NOT NULL AND scheduled_at IS NULL)
