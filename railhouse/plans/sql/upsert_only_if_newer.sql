-- uses: standard_rows
SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM standard_zone UNION ALL SELECT *, false FROM standard_rows)
QUALIFY row_number()
    OVER (PARTITION BY train_travel_id ORDER BY message_timestamp DESC, is_stored DESC) = 1
