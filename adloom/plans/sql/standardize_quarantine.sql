-- uses: conformed_rows
SELECT * FROM conformed_rows WHERE reason IS NOT NULL
