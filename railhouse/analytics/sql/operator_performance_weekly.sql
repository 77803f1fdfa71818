-- uses: train_run_summary
SELECT
    date_trunc('week', departure_date)::DATE AS week_start,
    operator_short_code,
    train_category,
    count(*) AS runs,
    count(*) FILTER (train_cancelled) AS cancelled_runs,
    count(*) FILTER (train_cancelled IS NOT TRUE AND cancelled_rows > 0) AS partly_cancelled_runs,
    count(final_delay) FILTER (train_cancelled IS NOT TRUE) AS measured_runs,
    avg((final_delay <= 5)::INTEGER) FILTER (train_cancelled IS NOT TRUE) AS punctuality,
    avg(final_delay) FILTER (train_cancelled IS NOT TRUE) AS mean_final_delay
FROM train_run_summary
GROUP BY ALL
