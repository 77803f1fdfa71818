-- uses: landed_messages as messages, upsert_only_if_newer
WITH given AS (
    SELECT 'landing' AS zone_name, message_timestamp AS moment FROM landing_zone
    UNION ALL SELECT 'standard', message_timestamp FROM standard_zone
    UNION ALL SELECT 'quality', data_quality_generation_time FROM quality_zone
),
states AS (
    SELECT *, 'before' AS state FROM given
    UNION ALL SELECT *, 'after' FROM given WHERE zone_name <> 'standard'
    UNION ALL SELECT 'standard', message_timestamp, 'after' FROM upsert_only_if_newer
    UNION ALL SELECT 'standard', message_timestamp, 'recovered'
    FROM (FROM upsert_only_if_newer EXCEPT FROM standard_zone)
)
SELECT
    zone_name,
    moment::DATE AS zone_day,
    count(*) FILTER (state = 'before') AS rows_before,
    count(*) FILTER (state = 'after' AND moment >= cut_off) AS rows_kept,
    count(*) FILTER (state = 'after' AND moment < cut_off) AS rows_archived,
    count(*) FILTER (state = 'recovered') AS rows_recovered
FROM (
    SELECT *, if(zone_name = 'landing', DATE '2024-03-31', DATE '2024-03-18') AS cut_off FROM states
)
GROUP BY ALL
