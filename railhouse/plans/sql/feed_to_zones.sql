-- uses: response_elements as messages, standard_rows
SELECT * FROM standard_rows
