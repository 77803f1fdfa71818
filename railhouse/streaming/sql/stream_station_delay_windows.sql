-- uses: standard_rows
SELECT
    station_short_code,
    date_trunc('hour', scheduled_time) AS window_start,
    count(*) AS stops,
    count(difference_in_minutes) FILTER (actual_time IS NOT NULL) AS measured,
    count(*) FILTER (actual_time IS NOT NULL AND difference_in_minutes > 5) AS late_stops,
    avg(difference_in_minutes) FILTER (actual_time IS NOT NULL) AS mean_delay,
    max(difference_in_minutes) FILTER (actual_time IS NOT NULL) AS max_delay
FROM standard_rows
WHERE station_short_code IS NOT NULL AND scheduled_time IS NOT NULL
GROUP BY ALL
