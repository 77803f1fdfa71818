-- uses: legs
SELECT
    from_station,
    to_station,
    len(planned) AS legs,
    coalesce(len(taken), 0) AS measured_legs,
    planned[(len(planned) + 1) // 2] AS median_scheduled_seconds,
    taken[(len(taken) + 1) // 2] AS median_actual_seconds,
    taken[(9 * len(taken) + 9) // 10] AS p90_actual_seconds,
    total_delay_gained
FROM (
    SELECT
        from_station,
        to_station,
        list_sort(list(scheduled_seconds)) AS planned,
        list_sort(list(actual_seconds) FILTER (actual_seconds >= 0)) AS taken,
        coalesce(sum(delay_gained), 0)::BIGINT AS total_delay_gained
    FROM legs
    GROUP BY ALL
)
