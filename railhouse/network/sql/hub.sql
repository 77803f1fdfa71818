-- The station with the most rows.
SELECT station_short_code
FROM standard_zone
WHERE station_short_code IS NOT NULL
GROUP BY station_short_code
ORDER BY count(*) DESC, station_short_code
LIMIT 1
