-- uses: checked_stop_rows
SELECT
    departure_date AS raw_text,
    count(*) AS row_count,
    count(DISTINCT (msg_partition, msg_offset)) AS message_count,
    min(message_timestamp) AS first_seen,
    max(message_timestamp) AS last_seen
FROM checked_stop_rows
WHERE bad_date
GROUP BY ALL
