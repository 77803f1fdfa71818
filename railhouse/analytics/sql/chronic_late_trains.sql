-- uses: train_run_summary
SELECT
    train_number,
    min(departure_date) AS first_date,
    max(departure_date) AS last_date,
    count(*) AS late_runs,
    sum(final_delay)::BIGINT AS total_delay,
    max(final_delay) AS worst_delay
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY train_number ORDER BY departure_date)
            - row_number() OVER (PARTITION BY train_number, final_delay > 5 ORDER BY departure_date)
            AS streak
    FROM train_run_summary
    WHERE final_delay IS NOT NULL
)
WHERE final_delay > 5
GROUP BY train_number, streak
HAVING count(*) >= 3
