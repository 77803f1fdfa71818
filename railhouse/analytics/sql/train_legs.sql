-- uses: legs
SELECT * EXCLUDE (arrived_at, arrival_delay) FROM legs
