-- uses: legs
WITH RECURSIVE held_up AS (
    SELECT run, lag(run) OVER segment AS ahead
    FROM (SELECT *, {'day': departure_date, 'train': train_number} AS run FROM legs)
    WHERE arrived_at IS NOT NULL
    WINDOW segment AS (PARTITION BY from_station, to_station ORDER BY arrived_at, train_travel_id)
    QUALIFY run <> ahead AND arrived_at - lag(arrived_at) OVER segment <= INTERVAL 180 SECOND
        AND arrival_delay >= 3 AND lag(arrival_delay) OVER segment >= 3
),
links AS (SELECT run, ahead AS other FROM held_up UNION SELECT ahead, run FROM held_up),
reached AS (
    SELECT run AS origin, run FROM links
    UNION
    SELECT origin, other FROM reached JOIN links USING (run) WHERE origin < other
)
SELECT
    run.train AS train_number,
    run.day AS departure_date,
    incident.day AS incident_date,
    incident.train AS incident_train,
    count(*) OVER (PARTITION BY incident) AS incident_runs
FROM (SELECT run, min(origin) AS incident FROM reached GROUP BY run)
