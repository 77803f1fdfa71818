-- uses: parse_train_messages
WITH marked AS (
    SELECT *, message_timestamp - lag(message_timestamp)
        OVER (PARTITION BY train_number ORDER BY message_timestamp) > INTERVAL 30 MINUTE AS gap
    FROM parse_train_messages
    WHERE train_number IS NOT NULL
)
SELECT
    train_number,
    min(message_timestamp) AS session_start,
    max(message_timestamp) AS session_end,
    count(*) AS messages,
    min(train_version) AS min_version,
    max(train_version) AS max_version
FROM (
    SELECT *, count(*) FILTER (gap)
        OVER (PARTITION BY train_number ORDER BY message_timestamp) AS gaps_so_far
    FROM marked
)
GROUP BY train_number, gaps_so_far
