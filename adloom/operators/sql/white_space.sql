-- The code points with the Unicode White_Space property, as one text to trim with.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(9, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x{85}\pZ]')
