-- uses: scan_log_messages as messages
-- Each message's train fields. A number or flag of another JSON type is null.
SELECT
    * EXCLUDE (train),
    try_cast(regexp_extract(train -> 'trainNumber', '^-?\d+$') AS BIGINT) AS train_number,
    train ->> 'departureDate' AS departure_date,
    try_cast(regexp_extract(train -> 'operatorUICCode', '^-?\d+$') AS BIGINT) AS operator_uic_code,
    train ->> 'operatorShortCode' AS operator_short_code,
    train ->> 'trainType' AS train_type,
    train ->> 'trainCategory' AS train_category,
    train ->> 'commuterLineID' AS commuter_line_id,
    try_cast(regexp_extract(train -> 'runningCurrently', '^(true|false)$') AS BOOLEAN)
        AS running_currently,
    try_cast(regexp_extract(train -> 'cancelled', '^(true|false)$') AS BOOLEAN) AS train_cancelled,
    try_cast(regexp_extract(train -> 'version', '^-?\d+$') AS BIGINT) AS train_version,
    train ->> 'timetableType' AS timetable_type,
    train ->> 'timetableAcceptanceDate' AS timetable_acceptance_date,
    CASE WHEN json_type(train, '$.timeTableRows') = 'ARRAY'
        THEN json_extract(train, '$.timeTableRows[*]')
    END AS timetable
FROM (SELECT *, try_cast(json_value AS JSON) AS train FROM messages)
