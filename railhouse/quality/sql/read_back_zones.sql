SELECT
    zone_name, moment::DATE AS zone_day, count(*) AS row_count,
    min(moment) AS first_time, max(moment) AS last_time
FROM (
    SELECT 'landing' AS zone_name, message_timestamp AS moment FROM landing_zone
    UNION ALL SELECT 'standard', message_timestamp FROM standard_zone
    UNION ALL SELECT 'quality', data_quality_generation_time FROM quality_zone
)
GROUP BY ALL
