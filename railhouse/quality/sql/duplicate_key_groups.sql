-- uses: flatten_stop_rows
SELECT
    train_number, station_short_code, scheduled_time, row_type,
    count(*) AS row_count,
    count(DISTINCT (msg_partition, msg_offset)) AS message_count,
    min(message_timestamp) AS first_seen,
    max(message_timestamp) AS last_seen
FROM flatten_stop_rows
GROUP BY ALL
HAVING count(*) > 1
