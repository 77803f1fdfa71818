-- uses: dwells
SELECT
    station_short_code,
    count(*) AS dwells,
    avg(scheduled_seconds) AS mean_scheduled_seconds,
    avg(actual_seconds) AS mean_actual_seconds,
    max(actual_seconds) AS max_actual_seconds,
    count(*) FILTER (actual_seconds - scheduled_seconds > 60) AS overruns
FROM dwells
GROUP BY ALL
