SELECT
    moment::DATE AS day,
    count(*) FILTER (kind = 'message') AS messages,
    count(*) FILTER (kind = 'stop') AS stops,
    count(*) FILTER (is_late) AS late_stops,
    count(*) FILTER (kind = 'report') AS reports
FROM (
    SELECT 'message' AS kind, message_timestamp AS moment, false AS is_late FROM landing_zone
    UNION ALL
    SELECT 'stop', scheduled_time, actual_time IS NOT NULL AND difference_in_minutes > 5
    FROM standard_zone
    UNION ALL
    SELECT 'report', data_quality_generation_time, false FROM quality_zone
)
WHERE day BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY ALL
