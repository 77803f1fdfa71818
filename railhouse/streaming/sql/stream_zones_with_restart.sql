-- uses: upsert_only_if_newer
SELECT * FROM upsert_only_if_newer
