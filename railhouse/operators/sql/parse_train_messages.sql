-- uses: parsed_messages
SELECT * EXCLUDE (json_value, timetable), len(timetable)::INTEGER AS stop_count
FROM parsed_messages
