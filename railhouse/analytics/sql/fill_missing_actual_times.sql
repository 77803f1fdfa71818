-- uses: route_rows
WITH neighbours AS (
    SELECT
        *,
        lag(seen IGNORE NULLS) OVER route AS earlier,
        lead(seen IGNORE NULLS) OVER route AS later
    FROM (
        SELECT *, CASE WHEN actual_time IS NOT NULL THEN {
            'id': train_travel_id,
            'planned': epoch_us(scheduled_time)::HUGEINT,
            'actual': epoch_us(actual_time)::HUGEINT
        } END AS seen
        FROM route_rows
        WHERE cancelled IS NOT TRUE
    )
    WINDOW route AS (PARTITION BY train_number, departure_date ORDER BY step)
),
fractions AS (
    SELECT
        *,
        greatest(later.planned - earlier.planned, 1) AS span,
        epoch_us(scheduled_time) - earlier.planned AS passed,
        earlier.actual * span + (later.actual - earlier.actual) * passed AS scaled
    FROM neighbours
    WHERE actual_time IS NULL AND earlier IS NOT NULL AND later IS NOT NULL
)
SELECT
    train_travel_id, train_number, departure_date, station_short_code, row_type, scheduled_time,
    earlier.id AS previous_id,
    later.id AS next_id,
    make_timestamp((scaled // (span * 1000000))::BIGINT * 1000000) AS filled_time
FROM fractions
