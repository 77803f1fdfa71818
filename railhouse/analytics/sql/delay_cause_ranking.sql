WITH per_row AS (
    SELECT
        train_travel_id, operator_short_code, cause.category_code, cause.detailed_category_code,
        greatest(coalesce(difference_in_minutes, 0), 0) AS delay, count(*) AS mentions
    FROM (SELECT *, unnest(causes) AS cause FROM standard_zone)
    WHERE cause IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT
        operator_short_code, category_code, detailed_category_code,
        sum(mentions)::BIGINT AS mentions,
        count(*) AS stop_rows,
        sum(delay)::BIGINT AS delay_minutes
    FROM per_row
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (PARTITION BY operator_short_code ORDER BY delay_minutes DESC))::INTEGER
        AS cause_rank
FROM totals
