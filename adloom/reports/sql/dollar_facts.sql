-- uses: facts
SELECT * FROM facts WHERE currency = 'USD' AND spend IS NOT NULL
