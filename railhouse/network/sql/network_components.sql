-- uses: legs
WITH RECURSIVE links AS (
    SELECT from_station, to_station FROM legs UNION SELECT to_station, from_station FROM legs
),
reached AS (
    SELECT from_station AS origin, from_station AS station FROM links
    UNION
    SELECT origin, to_station FROM reached JOIN links ON from_station = station
    WHERE origin < to_station
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT station AS station_short_code, min(origin) AS component FROM reached GROUP BY ALL)
