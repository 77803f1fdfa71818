-- uses: flatten_stop_rows
WITH texts AS (
    UNPIVOT (
        SELECT
            scheduled_time, live_estimate_time, actual_time, timetable_acceptance_date,
            train_ready.ready_timestamp
        FROM flatten_stop_rows
    )
    ON COLUMNS(*) INTO NAME field_name VALUE raw_text
),
checked AS (
    SELECT *, raw_text NOT LIKE '0000%' AND try_cast(regexp_extract(
        raw_text,
        '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3})'
            || '(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))$',
        1
    ) AS TIMESTAMP) IS NOT NULL AS well_formed
    FROM texts
)
SELECT
    field_name, raw_text, if(well_formed, 'offset', 'malformed') AS verdict, count(*) AS row_count
FROM checked
WHERE NOT (well_formed AND raw_text LIKE '%Z')
GROUP BY ALL
