SELECT
    station_short_code,
    scheduled_time::DATE AS service_day,
    count(*) AS movements,
    max(held) AS peak_movements,
    first(scheduled_time ORDER BY held DESC, scheduled_time) AS peak_start
FROM (
    SELECT station_short_code, scheduled_time, count(*) OVER (
        PARTITION BY station_short_code ORDER BY epoch_us(scheduled_time)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS held
    FROM standard_zone
    WHERE station_short_code IS NOT NULL AND scheduled_time IS NOT NULL AND cancelled IS NOT TRUE
)
GROUP BY ALL
