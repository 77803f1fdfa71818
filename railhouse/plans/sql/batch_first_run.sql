-- uses: standard_rows
SELECT * FROM standard_rows
