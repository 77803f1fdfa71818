-- uses: scan_log_messages
SELECT message_timestamp, json_value FROM scan_log_messages
EXCEPT ALL
SELECT message_timestamp, json_value FROM landing_zone
