-- uses: response_outcomes
WITH calls AS (
    SELECT
        fetch_id,
        fetched_at,
        outcome IN ('published', 'empty_array') AS worked,
        count(*) FILTER (worked) OVER (ORDER BY fetched_at DESC, fetch_id DESC) AS successes_left
    FROM response_outcomes
)
SELECT
    first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
    min(fetched_at) AS failing_since,
    count(*) FILTER (NOT worked) AS failed_calls,
    max(fetched_at) FILTER (worked) AS recovered_at
FROM calls
GROUP BY successes_left
HAVING failed_calls > 0
