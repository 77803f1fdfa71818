SELECT
    station_short_code,
    scheduled_time::DATE AS service_day,
    count(*) AS arrivals,
    count(*) FILTER (cancelled) AS cancelled_arrivals,
    count(delay) AS measured,
    count(*) FILTER (delay <= 5) AS on_time,
    avg((delay <= 5)::INTEGER) AS punctuality,
    avg(delay) AS mean_delay
FROM (
    SELECT *, CASE WHEN cancelled IS NOT TRUE AND actual_time IS NOT NULL
        THEN difference_in_minutes
    END AS delay
    FROM standard_zone
)
WHERE row_type = 'ARRIVAL' AND commercial_stop
    AND station_short_code IS NOT NULL AND scheduled_time IS NOT NULL
GROUP BY ALL
