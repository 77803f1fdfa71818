-- uses: rides
SELECT
    from_station,
    to_station,
    count(DISTINCT (train_number, departure_date)) AS runs,
    count(DISTINCT departure_date) AS service_days,
    min(date_sub('second', departs, arrives)) AS fastest_seconds,
    max(date_sub('second', departs, arrives)) AS slowest_seconds
FROM rides
GROUP BY ALL
