-- uses: standard_rows
SELECT * FROM standard_rows
UNION ALL
SELECT * FROM standard_zone ANTI JOIN standard_rows USING (train_travel_id)
