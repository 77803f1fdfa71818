SELECT
    lag(message_timestamp) OVER (ORDER BY message_timestamp) AS gap_start,
    message_timestamp AS gap_end,
    date_sub('second', gap_start, gap_end) AS gap_seconds
FROM train_messages
QUALIFY gap_end - gap_start > INTERVAL 15 MINUTE
