-- uses: checked_stop_rows
WITH arrivals AS (
    SELECT
        msg_partition,
        msg_offset,
        (max(message_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset))::DATE
            AS run_day
    FROM train_messages
),
merged AS (
    SELECT run_day, train_travel_id, count(*) AS stop_rows, max(message_timestamp) AS new_time
    FROM checked_stop_rows JOIN arrivals USING (msg_partition, msg_offset)
    GROUP BY ALL
),
compared AS (
    SELECT merged.*, coalesce(
        lag(new_time) OVER (PARTITION BY train_travel_id ORDER BY run_day), message_timestamp
    ) AS old_time
    FROM merged LEFT JOIN standard_zone USING (train_travel_id)
),
runs AS (
    SELECT
        run_day,
        sum(stop_rows)::BIGINT AS stop_rows,
        count(*) - count(old_time) AS inserted,
        count(old_time) AS replaced,
        count(*) FILTER (new_time < old_time) AS went_back
    FROM compared
    GROUP BY run_day
)
SELECT
    *,
    ((SELECT count(*) FROM standard_zone) + sum(inserted) OVER (ORDER BY run_day))::BIGINT
        AS standard_rows
FROM (SELECT run_day, count(*) AS messages FROM arrivals GROUP BY run_day)
JOIN runs USING (run_day)
