-- uses: standard_rows
SELECT
    incoming.train_travel_id,
    CASE
        WHEN held.train_travel_id IS NULL THEN 'inserted'
        WHEN incoming IS NOT DISTINCT FROM held THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action,
    held.message_timestamp AS old_message_timestamp,
    held.train_version AS old_version,
    incoming.message_timestamp AS new_message_timestamp,
    incoming.train_version AS new_version,
    coalesce(incoming.message_timestamp < held.message_timestamp, false) AS went_back
FROM standard_rows AS incoming
LEFT JOIN standard_zone AS held ON held.train_travel_id = incoming.train_travel_id
