-- uses: flatten_stop_rows
SELECT * FROM flatten_stop_rows
