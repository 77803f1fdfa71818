-- uses: batch_merge_run, land_raw_messages
SELECT
    'landing' AS zone_name,
    (SELECT count(*) FROM landing_zone) AS rows_before,
    count(*) AS rows_after,
    max(message_timestamp) AS newest_message
FROM land_raw_messages
UNION ALL
SELECT 'quality', count(*), count(*) + 1, NULL FROM quality_zone
UNION ALL
SELECT 'standard', (SELECT count(*) FROM standard_zone), count(*), max(message_timestamp)
FROM batch_merge_run
