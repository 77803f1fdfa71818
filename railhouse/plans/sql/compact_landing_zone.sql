SELECT message_timestamp, json_value, message_timestamp::DATE AS message_day, count(*) AS copies
FROM landing_zone
GROUP BY ALL
