-- uses: landed_messages as messages, checked_stop_rows
SELECT
    train_travel_id,
    if(held.message_timestamp IS NULL, 'missing', 'stale') AS finding,
    max(landed.message_timestamp) AS landed_timestamp,
    held.message_timestamp AS stored_timestamp,
    count(DISTINCT landed.message_timestamp) AS unmerged_reports
FROM checked_stop_rows AS landed
LEFT JOIN standard_zone AS held USING (train_travel_id)
WHERE held.message_timestamp IS NULL OR landed.message_timestamp > held.message_timestamp
GROUP BY ALL
