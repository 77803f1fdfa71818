-- uses: route_rows
SELECT
    train_number,
    departure_date,
    first(operator_short_code ORDER BY step) AS operator_short_code,
    first(train_category ORDER BY step) AS train_category,
    first(train_cancelled ORDER BY step) AS train_cancelled,
    first(station_short_code ORDER BY step) AS origin_station,
    min(scheduled_time) AS scheduled_start,
    first(delay ORDER BY step) AS start_delay,
    last(station_short_code ORDER BY step) AS destination_station,
    max(scheduled_time) AS scheduled_end,
    last(delay ORDER BY step) AS final_delay,
    count(*) AS route_rows,
    count(*) FILTER (cancelled) AS cancelled_rows,
    max(delay) AS max_delay
FROM route_rows
GROUP BY train_number, departure_date
