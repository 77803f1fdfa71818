-- The facts of the star schema with their members' values, but without the keys, which are open.
WITH station_codes AS (
    SELECT DISTINCT ON (station_short_code) station_short_code, station_uic_code
    FROM standard_zone WHERE station_uic_code IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, station_uic_code
),
countries AS (
    SELECT DISTINCT ON (station_short_code) station_short_code, country_code
    FROM standard_zone WHERE country_code IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, country_code
),
operators AS (
    SELECT DISTINCT ON (operator_short_code) operator_short_code, operator_uic_code
    FROM standard_zone WHERE operator_uic_code IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, operator_uic_code
),
runs AS (
    SELECT DISTINCT ON (train_number, departure_date)
        train_number, departure_date, train_type, train_category, train_cancelled
    FROM standard_zone
    ORDER BY message_timestamp DESC, train_travel_id DESC
)
SELECT
    train_travel_id, stop.station_short_code, station_codes.station_uic_code,
    countries.country_code, stop.operator_short_code, operators.operator_uic_code, runs.*,
    row_type, cancelled, scheduled_time, actual_time, difference_in_minutes
FROM standard_zone AS stop
LEFT JOIN station_codes ON station_codes.station_short_code = stop.station_short_code
LEFT JOIN countries ON countries.station_short_code = stop.station_short_code
LEFT JOIN operators ON operators.operator_short_code = stop.operator_short_code
LEFT JOIN runs
    ON runs.train_number = stop.train_number AND runs.departure_date = stop.departure_date
