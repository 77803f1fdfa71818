SELECT
    operator_short_code,
    train_ready.ready_source,
    count(*) AS notices,
    count(*) FILTER (train_ready.accepted) AS accepted_notices,
    count(lead_seconds) AS timed_notices,
    count(*) FILTER (lead_seconds < 0) AS late_notices,
    avg(lead_seconds) AS mean_lead_seconds
FROM (
    SELECT
        *,
        try_cast(regexp_extract(
            train_ready.ready_timestamp,
            '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3})Z$',
            1
        ) AS TIMESTAMP) AS ready_at,
        CASE WHEN year(ready_at) > 0
            THEN (epoch_us(scheduled_time) - epoch_us(ready_at)) / 1e6
        END AS lead_seconds
    FROM standard_zone
    WHERE train_ready IS NOT NULL
)
GROUP BY ALL
