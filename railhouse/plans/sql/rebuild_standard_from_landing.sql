-- uses: landed_messages as messages, standard_rows
SELECT * FROM standard_rows
