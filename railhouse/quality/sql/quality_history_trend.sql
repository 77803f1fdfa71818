WITH entries AS (
    SELECT *, 'missing_values.' AS prefix, unnest(map_entries(missing_values)) AS entry
    FROM quality_zone
    UNION ALL SELECT *, 'anomalies.', unnest(map_entries(anomalies)) FROM quality_zone
    UNION ALL
    SELECT *, '', {'key': 'duplicate_records', 'value': duplicate_records} FROM quality_zone
),
daily AS (
    SELECT
        data_quality_generation_time::DATE AS report_day,
        prefix || entry.key AS metric,
        count(*) AS reports,
        sum(entry.value) AS found,
        sum(total_train_travel_records) AS records
    FROM entries
    WHERE entry.value IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT report_day, metric, reports, found / nullif(records, 0) AS rate, (
        SELECT sum(found) / nullif(sum(records), 0)
        FROM daily AS earlier
        WHERE earlier.metric = daily.metric
            AND daily.report_day - earlier.report_day BETWEEN 1 AND 7
    ) AS baseline_rate
    FROM daily
)
SELECT *, coalesce(rate > 2 * baseline_rate, false) AS is_alert FROM rates
