-- uses: conformed_rows
SELECT * FROM conformed_rows
